"""Follow and unfollow events: validation, deduplication and their effect on the follow table.

Events arrive at least once and out of order. A clean event has a follower, an action that reads
``follow`` or ``unfollow`` after trimming and lower-casing, and one row per ``event_id`` (its first
arrival). The state of a pair is decided by its latest clean event by ``(event_time, event_id)``,
so the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.functions.actions import FOLLOW, UNFOLLOW, clean_action

EVENT_COLUMNS = ["event_id", "user_id", "follower_id", "action", "event_time", "ingest_time"]
HOUR_MICROS = 3_600_000_000
WEEK_MICROS = 7 * 24 * HOUR_MICROS
DAY = "INTERVAL 24 HOURS"


def normalise(events: DataFrame) -> DataFrame:
    """Events with ``action`` normalised (null when unknown) and a ``reason`` for unusable rows."""
    action = clean_action("action")
    return events.select(
        "event_id", "user_id", "follower_id", action.alias("action"), "event_time", "ingest_time",
        F.col("action").alias("raw_action"),
    ).withColumn(
        "reason",
        F.when(F.col("follower_id").isNull(), F.lit("null_follower"))
        .when(F.col("action").isNull(), F.lit("bad_action")),
    )


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest ``ingest_time`` copy (partial ``min_by`` aggregate)."""
    first = valid.groupBy("event_id").agg(
        F.min_by(F.struct(*EVENT_COLUMNS), F.col("ingest_time")).alias("_e")
    )
    return first.select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS])


def clean_events(events: DataFrame) -> DataFrame:
    """Valid, deduplicated events: ``event_id, user_id, follower_id, action, event_time, ingest_time``."""
    valid = normalise(events).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    return first_arrivals(valid)


def rejected_events(events: DataFrame) -> DataFrame:
    """Rows set aside by cleaning, with a reason: ``null_follower``, ``bad_action`` or ``duplicate``.

    A duplicate is a valid row other than the kept (earliest) copy of its ``event_id``. Copies of
    one event are few, so numbering them inside each ``event_id`` is a small per-key sort.
    """
    norm = normalise(events)
    copies = Window.partitionBy("event_id").orderBy("ingest_time")
    numbered = norm.where(F.col("reason").isNull()).withColumn("_n", F.row_number().over(copies))
    duplicates = numbered.where(F.col("_n") > 1).withColumn("reason", F.lit("duplicate")).drop("_n")
    rejected = norm.where(F.col("reason").isNotNull()).unionByName(duplicates)
    return rejected.select(
        "event_id", "user_id", "follower_id", F.col("raw_action").alias("action"),
        "event_time", "ingest_time", "reason",
    )


def latest_pair_events(clean: DataFrame) -> DataFrame:
    """Per pair ``(user_id, follower_id)``: the action of its latest event by ``(event_time, event_id)``."""
    return clean.groupBy("user_id", "follower_id").agg(
        F.max_by("action", F.struct("event_time", "event_id")).alias("last_action")
    )


def apply_events(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Current follows: snapshot pairs without events keep their state; others follow their last event."""
    last = latest_pair_events(clean)
    base = pairs.select("user_id", "follower_id", F.lit(True).alias("_snap"))
    merged = base.join(last, ["user_id", "follower_id"], "full")
    present = (F.col("last_action") == FOLLOW) | (F.col("last_action").isNull() & F.col("_snap"))
    return merged.where(present).select("user_id", "follower_id")


def late_events(clean: DataFrame, threshold_micros: int = HOUR_MICROS) -> DataFrame:
    """Clean events whose first arrival came more than ``threshold`` after they happened."""
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return clean.where(delay > threshold_micros).select(
        "event_id", "user_id", "action", "event_time", "ingest_time",
        F.floor(delay / 1_000_000).cast("long").alias("delay_seconds"),
    )


def quick_unfollows(clean: DataFrame) -> DataFrame:
    """Unfollows preceded by a follow of the same pair within the previous 24 hours.

    An equi-join on the pair with a time-range condition; ``follow_time`` is the latest such follow.
    """
    unf = clean.where(F.col("action") == UNFOLLOW).select(
        "event_id", "user_id", "follower_id", F.col("event_time").alias("unfollow_time")
    )
    fol = clean.where(F.col("action") == FOLLOW).select(
        "user_id", "follower_id", F.col("event_time").alias("follow_time")
    )
    cond = (
        (unf.user_id == fol.user_id)
        & (unf.follower_id == fol.follower_id)
        & (fol.follow_time >= unf.unfollow_time - F.expr(DAY))
        & (fol.follow_time < unf.unfollow_time)
    )
    joined = unf.join(fol, cond).select(unf.event_id, unf.user_id, unf.follower_id, "follow_time", "unfollow_time")
    return joined.groupBy("event_id", "user_id", "follower_id", "unfollow_time").agg(
        F.max("follow_time").alias("follow_time")
    ).select("event_id", "user_id", "follower_id", "follow_time", "unfollow_time")


def activity_summary(clean: DataFrame, simple: DataFrame) -> DataFrame:
    """Per account in the events: follows gained and lost, net, and snapshot follower count."""
    moves = clean.groupBy("user_id").agg(
        F.count_if(F.col("action") == FOLLOW).alias("gained"),
        F.count_if(F.col("action") == UNFOLLOW).alias("lost"),
    )
    followers = simple.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("snapshot_followers"))
    joined = moves.join(followers, "user_id", "left")
    return joined.select(
        "user_id", "gained", "lost", (F.col("gained") - F.col("lost")).alias("net"),
        F.coalesce("snapshot_followers", F.lit(0)).cast("long").alias("snapshot_followers"),
    )


def follow_periods(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """``(user_id, follower_id, valid_from, valid_to)``: when each follow was in force.

    Snapshot pairs were in force before the first event (``valid_from`` null); an open period has no
    ``valid_to``. Events that change nothing leave no trace. One shuffle on the pair serves all steps.
    """
    pair = ["user_id", "follower_id"]
    moves = clean.groupBy(*pair, "event_time").agg(F.max_by("action", "event_id").alias("action"))
    start = pairs.select(*pair, F.lit(None).cast("timestamp").alias("event_time"), F.lit(FOLLOW).alias("action"))
    in_order = Window.partitionBy(*pair).orderBy(F.asc_nulls_first("event_time"))
    changes = start.unionByName(moves).withColumn("_before", F.lag("action", 1, UNFOLLOW).over(in_order)).where("action <> _before")
    periods = changes.withColumn("valid_to", F.lead("event_time").over(in_order)).where(F.col("action") == FOLLOW)
    return periods.select(*pair, F.col("event_time").alias("valid_from"), "valid_to")


def follow_back_outcomes(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(event_id, outcome, returned_at)`` for every follow of another account.

    ``already``: the followed account followed back at that time; ``returned``: it did within seven
    days after; ``unknown``: the events end before those days are over; else ``not_returned``. Both
    directions of a pair meet in one window, so no event is joined with another.
    """
    time = F.unix_micros("event_time")
    both = clean.where(F.col("user_id") != F.col("follower_id")).select(
        "event_id", "user_id", "follower_id", "action", "event_time", time.alias("_t"),
        F.least("user_id", "follower_id").alias("_a"), F.greatest("user_id", "follower_id").alias("_b"),
    )
    of_pair = Window.partitionBy("_a", "_b").orderBy("_t")
    so_far, week = of_pair.rangeBetween(Window.unboundedPreceding, 0), of_pair.rangeBetween(1, WEEK_MICROS)

    def of_other(find) -> Column:
        """What ``find`` gives on the rows in which the account that this row names as followed is the follower."""
        return F.when(F.col("user_id") == F.col("_a"), find(F.col("follower_id") == F.col("_a"))).otherwise(
            find(F.col("follower_id") == F.col("_b")))

    state = of_other(lambda mine: F.max(F.when(mine, F.struct("_t", "event_id", "action"))).over(so_far))
    back = of_other(lambda mine: F.min(F.when(mine & (F.col("action") == FOLLOW), F.col("event_time"))).over(week))
    follows = both.withColumns({"_state": state, "_back": back}).where(F.col("action") == FOLLOW)
    reverse = pairs.select(F.col("user_id").alias("follower_id"), F.col("follower_id").alias("user_id"), F.lit(True).alias("_snap"))
    last = clean.agg(F.max(time)).first()[0] or 0
    outcome = (
        F.when(F.coalesce(F.col("_state.action") == FOLLOW, F.col("_snap"), F.lit(False)), "already")
        .when(F.col("_back").isNotNull(), "returned")
        .when(F.col("_t") + WEEK_MICROS > last, "unknown").otherwise("not_returned")
    )
    return follows.join(reverse, ["user_id", "follower_id"], "left").select(
        "event_id", outcome.alias("outcome"), F.when(outcome == "returned", F.col("_back")).alias("returned_at")
    )
