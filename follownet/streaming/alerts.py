"""Live alerts: two accounts that one follows start to follow the same third account within a day.

A follow can only complete an alert together with another follow of the same account at most a day
away. Each micro-batch therefore looks at the accounts it touched, on its days and those next to them,
and nothing else. More follows only ever add alerts or make them earlier, so the earliest alert of
each pair does not depend on how the stream was cut, and a late event mends what was said before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.functions.actions import FOLLOW
from follownet.operators.skew import PlacedRows
from follownet.streaming.commit import commit_once, read_committed
from follownet.streaming.jobs import run_to_end, valid_events

FOLLOWS = "user_id long, follower_id long, event_time timestamp, day long"
ALERTS = "account_id long, suggested_id long, alerted_at timestamp"
DAY_MICROS = 86_400_000_000


def joint_follows(follows: DataFrame, friends: PlacedRows) -> DataFrame:
    """``ALERTS`` rows: when a second friend first followed an account within a day of another friend.

    ``follows`` has the columns of ``FOLLOWS``; ``friends`` holds ``(friend, account_id)`` by friend. In order of
    time, the first two follows by different friends within a day stand next to each other.
    """
    several = follows.groupBy("user_id").agg(F.min("follower_id").alias("low"), F.max("follower_id").alias("high")).where("low < high")
    told = friends.join(follows.join(several, "user_id", "left_semi").select(F.col("follower_id").alias("friend"), "user_id", "event_time"))
    in_order = Window.partitionBy("account_id", "user_id").orderBy("event_time", "friend")
    micros = F.unix_micros("event_time")
    joint = told.where("account_id <> user_id").select(
        "account_id", F.col("user_id").alias("suggested_id"), "event_time",
        ((F.lag("friend").over(in_order) != F.col("friend")) & (micros - F.lag(micros).over(in_order) <= DAY_MICROS)).alias("joint"),
    )
    return joint.where("joint").groupBy("account_id", "suggested_id").agg(F.min("event_time").alias("alerted_at"))


def follow_alerts(spark: SparkSession, stream: DataFrame, simple: DataFrame, out: str, checkpoint: str) -> None:
    """Commit the follows and the alerts of each micro-batch to ``out``; :func:`alerts` reads the result.

    ``simple`` holds the follows ``(src, dst)`` that make friends: ``dst`` follows ``src``. Copies of an event
    need no removal, since one friend alone never completes an alert.
    """
    friends = PlacedRows(simple.select(F.col("src").alias("friend"), F.col("dst").alias("account_id")), "friend")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch, f"{out}/follows", batch_id)
        fresh = read_committed(spark, f"{out}/follows", FOLLOWS, batch_id + 1, since=batch_id)
        first, last = fresh.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        near = fresh.select("user_id", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)).alias("day")).distinct()
        known = read_committed(spark, f"{out}/follows", FOLLOWS, batch_id + 1).where(F.col("day").between(first - 1, last + 1))
        commit_once(joint_follows(known.join(near, ["user_id", "day"], "left_semi"), friends), f"{out}/alerts", batch_id)

    follows = valid_events(stream).where((F.col("action") == FOLLOW) & (F.col("user_id") != F.col("follower_id"))).select(
        "user_id", "follower_id", "event_time", F.floor(F.unix_micros("event_time") / DAY_MICROS).alias("day")
    )
    try:
        run_to_end(follows, checkpoint, on_batch)
    finally:
        friends.release()


def alerts(spark: SparkSession, simple: DataFrame, out: str) -> DataFrame:
    """One row for each account and suggestion, at its earliest time; without accounts followed already by then."""
    pair = ["account_id", "suggested_id"]
    first = read_committed(spark, f"{out}/alerts", ALERTS).groupBy(*pair).agg(F.min("alerted_at").alias("alerted_at"))
    friends = simple.select(F.col("dst").alias("account_id"), F.col("src").alias("suggested_id"))
    own = read_committed(spark, f"{out}/follows", FOLLOWS).groupBy(F.col("follower_id").alias("account_id"), F.col("user_id").alias("suggested_id")).agg(
        F.min("event_time").alias("followed_at")
    )
    new = first.join(friends, pair, "left_anti").join(own, pair, "left")
    return new.where("followed_at is null or followed_at > alerted_at").select(*pair, "alerted_at")
