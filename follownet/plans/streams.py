"""Streaming jobs over the follow event table, run to the end of the available data.

Each job streams ``follow_events`` from the data folder, writes its outputs and checkpoint under
a fresh folder below ``spark.checkpoint.dir`` (or the ``out`` folder given), and returns the final
table read back from what the stream committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.functions.actions import FOLLOW
from follownet.plans.events import APPLY_FOLLOW_EVENTS_SQL, CLEAN_CTE, snapshot_pairs
from follownet.operators.edges import as_edges, simple_edges
from follownet.plans.sql_common import EDGES_CTE, SIMPLE_CTE
from follownet.session import cut_lineage, work_path
from follownet.sources import versioned
from follownet.sources.tables import read_edges
from follownet.streaming import alerts as L
from follownet.streaming import jobs as J
from follownet.streaming.commit import BATCH, commit_once, read_committed

#: A glob, since a file stream does not take the path of a single file.
EVENTS = "follow_events.parque[t]"
DELTA_SCHEMA = "user_id long, follower_id long, present boolean"


def _stream(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """The event stream: the folder's ``follow_events`` table, or every file landing in ``source``."""
    if source is not None:
        return J.event_stream(spark, source)
    return J.event_stream(spark, f"{folder}/{EVENTS}")


def _latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values committed by the latest micro-batch."""
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_follow_ingest(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None) -> DataFrame:
    out = out or work_path(spark, "stream_follow_ingest")
    J.ingest(spark, lambda: _stream(spark, folder, source), out, f"{out}/_checkpoint")
    return J.ingested(spark, out)


def stream_hourly_follows(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None) -> DataFrame:
    out = out or work_path(spark, "stream_hourly_follows")
    J.hourly_counts(spark, _stream(spark, folder, source), f"{out}/updates", f"{out}/_checkpoint")
    updates = read_committed(spark, f"{out}/updates", "window_start timestamp, follows long, unfollows long")
    return _latest(updates, ["window_start"], ["follows", "unfollows"])


def stream_trending_accounts(
    spark: SparkSession, folder: str, k: int = 10, out: str | None = None, source: str | None = None
) -> DataFrame:
    out = out or work_path(spark, "stream_trending_accounts")
    J.daily_follow_counts(spark, _stream(spark, folder, source), f"{out}/updates", f"{out}/_checkpoint")
    updates = read_committed(spark, f"{out}/updates", "day_number int, user_id long, follows long")
    counts = _latest(updates, ["day_number", "user_id"], ["follows"])
    order = Window.partitionBy("day_number").orderBy(F.desc("follows"), F.asc("user_id"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(F.date_from_unix_date("day_number").alias("day"), "rank", "user_id", "follows")


def current_follows(spark: SparkSession, table: str, before: int | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Read the follow table: its latest compacted version merged with the newer micro-batch deltas.

    Version ``k`` holds every change of micro-batches below ``k``; each delta row is the pair's
    latest state after its micro-batch, so the newest delta of a pair decides. ``before`` asks for
    the table as it was before that micro-batch, ``pairs`` for these pairs alone.
    """
    number = versioned.latest_version_number(spark, table, before)
    base = versioned.read_at_most(spark, table, number)
    deltas = read_committed(spark, f"{table}/deltas", DELTA_SCHEMA, before, since=number)
    if pairs is not None:
        base, deltas = (df.join(pairs, ["user_id", "follower_id"], "left_semi") for df in (base, deltas))
    newest = _latest(deltas, ["user_id", "follower_id"], ["present"])
    kept = base.join(newest.select("user_id", "follower_id"), ["user_id", "follower_id"], "left_anti")
    added = newest.where(F.col("present")).select("user_id", "follower_id")
    return kept.unionByName(added)


def _start_table(spark: SparkSession, folder: str, table: str) -> None:
    """Version 0 of a follow table: the distinct snapshot pairs."""
    if versioned.read_at_most(spark, table, 0) is None:
        versioned.write_version_at(snapshot_pairs(spark, folder), table, 0)


def _upsert(changed: DataFrame, table: str, batch_id: int, compact_every: int) -> None:
    """Commit the pairs that a micro-batch touched, and compact the table every ``compact_every`` of them."""
    delta = changed.select("user_id", "follower_id", (F.col("action") == FOLLOW).alias("present"))
    commit_once(delta, f"{table}/deltas", batch_id)
    if (batch_id + 1) % compact_every == 0:
        versioned.write_version_at(current_follows(changed.sparkSession, table, batch_id + 1), table, batch_id + 1)


def stream_graph_update(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    source: str | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Keep a follow table current: each micro-batch upserts followed pairs and deletes unfollowed ones.

    The table is merge-on-read. Version 0 is the distinct snapshot pairs. Micro-batch ``b``
    commits only the pairs it touched, each with its present/absent state, as delta ``b`` (work in
    proportion to the micro-batch); every ``compact_every`` micro-batches the merged table is
    written as version ``b + 1``. Replayed micro-batches find their delta and version done.
    """
    table = table or work_path(spark, "stream_follow_table")
    _start_table(spark, folder, table)
    J.pair_states(
        spark, _stream(spark, folder, source), f"{table}/_checkpoint",
        lambda changed, batch_id: _upsert(changed, table, batch_id, compact_every),
    )
    return current_follows(spark, table)


def stream_follower_counts(
    spark: SparkSession, folder: str, out: str | None = None, source: str | None = None, compact_every: int = 10
) -> DataFrame:
    """Follower counts kept current by differences.

    A micro-batch looks up how its pairs stood before it, in the follow table that it also keeps, and
    commits how many followers each account it touched gained or lost. The counts are those of the
    snapshot plus all such changes.
    """
    out = out or work_path(spark, "stream_follower_counts")
    table, changes = f"{out}/follows", f"{out}/changes"
    _start_table(spark, folder, table)
    real = F.col("user_id") != F.col("follower_id")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        _upsert(changed, table, batch_id, compact_every)
        touched = read_committed(spark, f"{table}/deltas", DELTA_SCHEMA, batch_id + 1, since=batch_id)
        before = current_follows(spark, table, batch_id, touched).withColumn("step", F.lit(-1))
        after = touched.select("user_id", "follower_id", F.col("present").cast("int").alias("step"))
        moved = before.unionByName(after).groupBy("user_id").agg(F.sum(F.when(real, F.col("step")).otherwise(0)).alias("change"))
        commit_once(moved, changes, batch_id)

    J.pair_states(spark, _stream(spark, folder, source), f"{out}/_checkpoint", on_batch)
    snapshot = versioned.read_at_most(spark, table, 0).groupBy("user_id").agg(F.count_if(real).alias("change"))
    moved = read_committed(spark, changes, "user_id long, change long").select("user_id", "change")
    return snapshot.unionByName(moved).groupBy("user_id").agg(F.sum("change").alias("followers"))


def stream_follow_alerts(spark: SparkSession, folder: str, out: str | None = None, source: str | None = None) -> DataFrame:
    """Tell an account when two accounts it follows start to follow the same third one within a day."""
    out = out or work_path(spark, "stream_follow_alerts")
    simple = cut_lineage(simple_edges(as_edges(read_edges(spark, folder))))
    L.follow_alerts(spark, _stream(spark, folder, source), simple, out, f"{out}/_checkpoint")
    return L.alerts(spark, simple, out)


# Reference SQL stating each job's final result (DuckDB, tables registered as views).
STREAM_FOLLOW_INGEST_SQL = f"WITH {CLEAN_CTE} SELECT * FROM ce"
STREAM_HOURLY_FOLLOWS_SQL = (
    f"WITH {CLEAN_CTE} SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start, "
    "count(*) FILTER (WHERE action = 'follow') AS follows, count(*) FILTER (WHERE action = 'unfollow') AS unfollows "
    "FROM ce GROUP BY 1"
)
STREAM_TRENDING_ACCOUNTS_SQL = (
    f"WITH {CLEAN_CTE}, c AS (SELECT DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS day, "
    "user_id, count(*) AS follows FROM ce WHERE action = 'follow' GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY follows DESC, user_id) AS rank FROM c) "
    "SELECT day, rank::INTEGER AS rank, user_id, follows FROM r WHERE rank <= 10"
)
STREAM_GRAPH_UPDATE_SQL = APPLY_FOLLOW_EVENTS_SQL
STREAM_FOLLOWER_COUNTS_SQL = (
    f"WITH {EDGES_CTE}, {CLEAN_CTE}, sp AS (SELECT DISTINCT src AS user_id, dst AS follower_id FROM e), "
    "last AS (SELECT user_id, follower_id, arg_max(action, (event_time, event_id)) AS a FROM ce GROUP BY 1, 2), "
    "pr AS (SELECT coalesce(sp.user_id, last.user_id) AS user_id, coalesce(sp.follower_id, last.follower_id) AS follower_id, "
    "(last.a = 'follow' OR (last.a IS NULL AND sp.user_id IS NOT NULL)) AS present "
    "FROM sp FULL JOIN last ON sp.user_id = last.user_id AND sp.follower_id = last.follower_id) "
    "SELECT user_id, count(*) FILTER (WHERE present AND follower_id <> user_id) AS followers FROM pr GROUP BY user_id"
)
STREAM_FOLLOW_ALERTS_SQL = (
    f"WITH {SIMPLE_CTE}, {CLEAN_CTE}, w AS (SELECT DISTINCT user_id AS b, follower_id AS c, event_time AS t FROM ce WHERE action = 'follow' AND user_id <> follower_id), "
    "p AS (SELECT n.b, n.c, o.c AS d, n.t FROM w n JOIN w o ON n.b = o.b AND n.c <> o.c AND o.t BETWEEN n.t - INTERVAL 24 HOUR AND n.t), "
    "r AS (SELECT x.dst AS a, p.b, min(p.t) AS t FROM p JOIN s x ON x.src = p.c JOIN s y ON y.src = p.d AND y.dst = x.dst WHERE x.dst <> p.b GROUP BY 1, 2) "
    "SELECT a AS account_id, b AS suggested_id, t AS alerted_at FROM r WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.src = r.b AND s.dst = r.a) "
    "AND NOT EXISTS (SELECT 1 FROM w WHERE w.b = r.b AND w.c = r.a AND w.t <= r.t)"
)
