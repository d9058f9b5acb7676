"""Daily views of the follow event stream: traffic per client and follower counts day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.functions.actions import FOLLOW
from follownet.operators import events as E
from follownet.plans.events import CLEAN_CTE, snapshot_pairs
from follownet.plans.sql_common import EDGES_CTE
from follownet.session import cut_lineage
from follownet.sources.tables import read_follow_events


def utc_day(column: str):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def follow_events_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Follows and unfollows per client app and UTC day of the event, to watch partner-app traffic."""
    events = read_follow_events(spark, folder)
    valid = E.normalise(events.withColumn("ingest_time", F.struct("ingest_time", "client"))).where(F.col("reason").isNull())
    first = valid.groupBy("event_id").agg(F.min_by(F.struct("action", "event_time", "ingest_time"), "ingest_time").alias("e"))
    return first.groupBy(F.col("e.ingest_time.client").alias("client"), utc_day("e.event_time").alias("day")).agg(
        F.count_if(F.col("e.action") == FOLLOW).alias("follows"), F.count_if(F.col("e.action") != FOLLOW).alias("unfollows")
    )


def follower_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's followers at the end of each UTC day that the events cover, and the change on that day.

    The last event of a pair on a day says whether the follow stands; only days on which that
    changes are carried to the account, so the work follows the events, not pairs times days.
    """
    clean = cut_lineage(E.clean_events(read_follow_events(spark, folder)).select(
        "user_id", "follower_id", "action", "event_time", "event_id", utc_day("event_time").alias("day")
    ))
    pairs = cut_lineage(snapshot_pairs(spark, folder))
    key = ["user_id", "follower_id"]
    ends = clean.groupBy(*key, "day").agg((F.max_by("action", F.struct("event_time", "event_id")) == FOLLOW).alias("now"))
    before = F.coalesce(F.lag("now").over(Window.partitionBy(*key).orderBy("day")), F.col("held"), F.lit(False))
    moves = ends.join(pairs.withColumn("held", F.lit(True)), key, "left").withColumn("before", before).where(
        (F.col("now") != F.col("before")) & (F.col("user_id") != F.col("follower_id"))
    )
    change = moves.groupBy("user_id", "day").agg(F.sum(F.when(F.col("now"), 1).otherwise(-1)).alias("net_change"))
    start = pairs.groupBy("user_id").agg(F.count_if(F.col("user_id") != F.col("follower_id")).alias("start"))
    first, last = clean.agg(F.min("day"), F.max("day")).first()
    users = start.join(clean.select("user_id").distinct(), "user_id", "full").fillna(0, ["start"])
    days = users.withColumn("day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    so_far = Window.partitionBy("user_id").orderBy("day")
    return days.join(change, ["user_id", "day"], "left").withColumn("net_change", F.coalesce("net_change", F.lit(0))).select(
        "user_id", "day", (F.col("start") + F.sum("net_change").over(so_far)).alias("followers"), "net_change"
    )


FOLLOW_EVENTS_PER_CLIENT_SQL = (
    "WITH v AS (SELECT *, lower(trim(action)) AS a FROM follow_events WHERE follower_id IS NOT NULL), "
    "c AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) AS n FROM v WHERE a IN ('follow', 'unfollow')) "
    "SELECT client, DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day, "
    "count(*) FILTER (WHERE a = 'follow') AS follows, count(*) FILTER (WHERE a = 'unfollow') AS unfollows FROM c WHERE n = 1 GROUP BY 1, 2"
)
FOLLOWER_GROWTH_DAILY_SQL = (
    f"WITH {EDGES_CTE}, {CLEAN_CTE}, sp AS (SELECT DISTINCT src AS u, dst AS f FROM e), "
    "ev AS (SELECT user_id AS u, follower_id AS f, action, event_time, event_id, "
    "DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day FROM ce), "
    "days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ev), "
    "st AS (SELECT u, f, d.day, arg_max(action, (event_time, event_id)) AS a FROM ev JOIN days d ON ev.day <= d.day GROUP BY 1, 2, 3), "
    "us AS (SELECT u FROM sp UNION SELECT u FROM ev), "
    "b AS (SELECT u, count(*) FILTER (WHERE u <> f) AS n FROM sp GROUP BY u), "
    "ch AS (SELECT st.u, st.day, sum((a = 'follow')::INT - (sp.u IS NOT NULL)::INT) AS c FROM st LEFT JOIN sp ON sp.u = st.u AND sp.f = st.f "
    "WHERE st.u <> st.f GROUP BY 1, 2), "
    "r AS (SELECT us.u AS user_id, d.day, coalesce(b.n, 0) AS base, coalesce(b.n, 0) + coalesce(ch.c, 0) AS followers "
    "FROM us CROSS JOIN days d LEFT JOIN b ON b.u = us.u LEFT JOIN ch ON ch.u = us.u AND ch.day = d.day) "
    "SELECT user_id, day, followers::BIGINT AS followers, (followers - lag(followers, 1, base) OVER (PARTITION BY user_id ORDER BY day))::BIGINT AS net_change FROM r"
)
