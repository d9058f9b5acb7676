"""Batch jobs over the follow event stream: cleaning, applying events, lateness and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import events as E
from follownet.operators.edges import as_edges, simple_edges
from follownet.plans.sql_common import EDGES_CTE, SIMPLE_CTE
from follownet.session import cut_lineage, work_path
from follownet.sources import versioned
from follownet.sources.tables import read_edges, read_follow_events


def follow_events_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean events and the quarantined rows (with reasons); return the clean table."""
    events = read_follow_events(spark, folder)
    out = out or work_path(spark, "follow_events_clean")
    E.rejected_events(events).write.parquet(f"{out}/quarantine")
    E.clean_events(events).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def snapshot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    edges = as_edges(read_edges(spark, folder))
    return edges.select(F.col("src").alias("user_id"), F.col("dst").alias("follower_id")).distinct()


def apply_follow_events(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Apply all clean events to the distinct snapshot pairs; write the result as a new table version."""
    clean = E.clean_events(read_follow_events(spark, folder))
    current = E.apply_events(snapshot_pairs(spark, folder), clean)
    table = table or work_path(spark, "follows")
    return spark.read.parquet(versioned.write_version(current, table))


def late_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.late_events(E.clean_events(read_follow_events(spark, folder)))


def quick_unfollows(spark: SparkSession, folder: str) -> DataFrame:
    return E.quick_unfollows(E.clean_events(read_follow_events(spark, folder)))


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    clean = E.clean_events(read_follow_events(spark, folder))
    simple = simple_edges(as_edges(read_edges(spark, folder)))
    return E.activity_summary(clean, simple)


def follow_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the periods in which each follow was in force, so that the graph of any past moment can be restored."""
    clean = E.clean_events(read_follow_events(spark, folder))
    out = out or work_path(spark, "follow_history")
    E.follow_periods(snapshot_pairs(spark, folder), clean).write.parquet(out)
    return spark.read.parquet(out)


def follow_back_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For every new follow, whether and when the followed account followed back within a week."""
    clean = cut_lineage(E.clean_events(read_follow_events(spark, folder)))
    return E.follow_back_outcomes(clean, snapshot_pairs(spark, folder))


# Clean events: valid rows, first arrival per event_id.
CLEAN_CTE = (
    "v AS (SELECT event_id, user_id, follower_id, lower(regexp_replace(action, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')) AS action, "
    "event_time, ingest_time FROM follow_events WHERE follower_id IS NOT NULL), "
    "ce AS (SELECT event_id, user_id, follower_id, action, event_time, ingest_time FROM (SELECT *, row_number() OVER "
    "(PARTITION BY event_id ORDER BY ingest_time) AS rn FROM v WHERE action IN ('follow', 'unfollow')) WHERE rn = 1)"
)

# Reference SQL stating each job's result (DuckDB, tables registered as views).
FOLLOW_EVENTS_CLEAN_SQL = f"WITH {CLEAN_CTE} SELECT * FROM ce"
APPLY_FOLLOW_EVENTS_SQL = (
    f"WITH {EDGES_CTE}, {CLEAN_CTE}, sp AS (SELECT DISTINCT src AS user_id, dst AS follower_id FROM e), "
    "last AS (SELECT user_id, follower_id, arg_max(action, (event_time, event_id)) AS a FROM ce GROUP BY 1, 2) "
    "SELECT coalesce(sp.user_id, last.user_id) AS user_id, coalesce(sp.follower_id, last.follower_id) AS follower_id "
    "FROM sp FULL JOIN last ON sp.user_id = last.user_id AND sp.follower_id = last.follower_id "
    "WHERE last.a = 'follow' OR (last.a IS NULL AND sp.user_id IS NOT NULL)"
)
LATE_FOLLOW_EVENTS_SQL = (
    f"WITH {CLEAN_CTE} SELECT event_id, user_id, action, event_time, ingest_time, "
    "((epoch_us(ingest_time) - epoch_us(event_time)) // 1000000)::BIGINT AS delay_seconds FROM ce "
    "WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000"
)
QUICK_UNFOLLOWS_SQL = (
    f"WITH {CLEAN_CTE} SELECT u.event_id, u.user_id, u.follower_id, max(f.event_time) AS follow_time, "
    "u.event_time AS unfollow_time FROM ce u JOIN ce f ON f.user_id = u.user_id AND f.follower_id = u.follower_id "
    "AND f.action = 'follow' AND f.event_time >= u.event_time - INTERVAL 24 HOURS AND f.event_time < u.event_time "
    "WHERE u.action = 'unfollow' GROUP BY u.event_id, u.user_id, u.follower_id, u.event_time"
)
ACCOUNT_ACTIVITY_SUMMARY_SQL = (
    f"WITH {SIMPLE_CTE}, {CLEAN_CTE}, m AS (SELECT user_id, count(*) FILTER (WHERE action = 'follow') AS gained, "
    "count(*) FILTER (WHERE action = 'unfollow') AS lost FROM ce GROUP BY user_id), "
    "c AS (SELECT src, count(*) AS n FROM s GROUP BY src) "
    "SELECT user_id, gained, lost, gained - lost AS net, coalesce(c.n, 0)::BIGINT AS snapshot_followers "
    "FROM m LEFT JOIN c ON c.src = m.user_id"
)
FOLLOW_HISTORY_SQL = (
    f"WITH {EDGES_CTE}, {CLEAN_CTE}, sp AS (SELECT DISTINCT src AS u, dst AS f FROM e), "
    "m AS (SELECT user_id AS u, follower_id AS f, event_time AS t, arg_max(action, event_id) AS a FROM ce GROUP BY 1, 2, 3), "
    "h AS (SELECT m.u, m.f, m.t, m.a, arg_max(p.a, p.t) AS prev FROM m LEFT JOIN m p ON p.u = m.u AND p.f = m.f AND p.t < m.t GROUP BY 1, 2, 3, 4), "
    "o AS (SELECT h.u, h.f, h.t FROM h LEFT JOIN sp ON sp.u = h.u AND sp.f = h.f WHERE h.a = 'follow' AND "
    "coalesce(h.prev = 'unfollow', sp.u IS NULL) UNION ALL SELECT u, f, NULL FROM sp) "
    "SELECT o.u AS user_id, o.f AS follower_id, o.t AS valid_from, min(x.t) AS valid_to FROM o LEFT JOIN m x "
    "ON x.u = o.u AND x.f = o.f AND x.a = 'unfollow' AND (o.t IS NULL OR x.t > o.t) GROUP BY 1, 2, 3"
)
FOLLOW_BACK_OUTCOMES_SQL = (
    f"WITH {EDGES_CTE}, {CLEAN_CTE}, x AS (SELECT * FROM ce WHERE action = 'follow' AND user_id <> follower_id), "
    "r AS (SELECT x.event_id, x.event_time AS t, ce.* EXCLUDE (event_id), ce.event_id AS other FROM x "
    "JOIN ce ON ce.user_id = x.follower_id AND ce.follower_id = x.user_id), "
    "s AS (SELECT event_id, arg_max(action, (event_time, other)) AS a FROM r WHERE event_time <= t GROUP BY 1), "
    "b AS (SELECT event_id, min(event_time) AS back FROM r WHERE action = 'follow' AND event_time > t AND event_time <= t + INTERVAL 7 DAYS GROUP BY 1), "
    "j AS (SELECT x.event_id, back, CASE WHEN coalesce(s.a = 'follow', (x.follower_id, x.user_id) IN (SELECT (src, dst) FROM e)) THEN 'already' "
    "WHEN back IS NOT NULL THEN 'returned' WHEN (SELECT max(event_time) FROM ce) < x.event_time + INTERVAL 7 DAYS THEN 'unknown' "
    "ELSE 'not_returned' END AS outcome FROM x LEFT JOIN s ON s.event_id = x.event_id LEFT JOIN b ON b.event_id = x.event_id) "
    "SELECT event_id, outcome, CASE WHEN outcome = 'returned' THEN back END AS returned_at FROM j"
)
