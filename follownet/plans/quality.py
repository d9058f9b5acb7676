"""Data-quality jobs on the raw dump: quarantining bad lines and merging the dump into the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators.edges import as_edges
from follownet.plans.sql_common import DUMP_EDGES_CTE, EDGES_CTE
from follownet.session import work_path
from follownet.sources import lines as L
from follownet.sources import versioned
from follownet.sources.tables import read_edge_lines, read_edges


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Distinct bad lines with their reason and number of occurrences."""
    tagged = lines.select("value", L.line_reason().alias("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    return bad.groupBy("value", "reason").agg(F.count(F.lit(1)).alias("occurrences"))


def edge_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write bad lines (with reasons) and good lines (as typed follows) to separate tables."""
    lines = read_edge_lines(spark, folder)
    out = out or work_path(spark, "edge_line_quarantine")
    L.parse_edge_lines(lines).write.parquet(f"{out}/follows")
    quarantine_lines(lines).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def merge_sources(snapshot: DataFrame, dump: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct pairs from both inputs with ``in_snapshot`` / ``in_dump`` flags (flags OR-ed per pair)."""
    tagged = snapshot.select(
        F.col("src").alias("user_id"), F.col("dst").alias("follower_id"),
        F.lit(True).alias("in_snapshot"), F.lit(False).alias("in_dump"),
    ).unionByName(
        dump.select(
            F.col("src").alias("user_id"), F.col("dst").alias("follower_id"),
            F.lit(False).alias("in_snapshot"), F.lit(True).alias("in_dump"),
        )
    )
    if current is not None:
        tagged = tagged.unionByName(current.select("user_id", "follower_id", "in_snapshot", "in_dump"))
    return tagged.groupBy("user_id", "follower_id").agg(
        F.bool_or("in_snapshot").alias("in_snapshot"), F.bool_or("in_dump").alias("in_dump")
    )


def edge_dump_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert snapshot and parsed-dump follows into a versioned follow table keyed by the pair."""
    table = table or work_path(spark, "merged_follows")
    snapshot = as_edges(read_edges(spark, folder))
    dump = as_edges(L.parse_edge_lines(read_edge_lines(spark, folder)))
    merged = merge_sources(snapshot, dump, versioned.read_latest(spark, table))
    return spark.read.parquet(versioned.write_version(merged, table))


def strict_dump_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a raw dump as the next version of the follow table ``out``, unless one of its lines is bad.

    Returns one row: ``lines``, ``bad_lines`` and ``accepted``. A refused dump leaves the table as it was.
    """
    lines = read_edge_lines(spark, folder)
    seen = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(L.line_reason().isNotNull()).alias("bad_lines")).first()
    accepted = seen.bad_lines == 0
    if accepted:
        versioned.write_version(L.parse_edge_lines(lines, strict=True), out or work_path(spark, "strict_dump_load"))
    return spark.createDataFrame([(seen.lines, seen.bad_lines, accepted)], "lines long, bad_lines long, accepted boolean")


# Reference SQL stating each job's result (DuckDB, tables registered as views).
_REASON = (
    "CASE WHEN regexp_replace(value, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') = '' THEN 'blank' "
    "WHEN strpos(value, ',') = 0 THEN 'missing_field' ELSE 'bad_id' END"
)
EDGE_LINE_QUARANTINE_SQL = (
    f"WITH {DUMP_EDGES_CTE} SELECT value, {_REASON} AS reason, count(*) AS occurrences FROM f "
    "WHERE src IS NULL OR dst IS NULL GROUP BY value"
)
STRICT_DUMP_LOAD_SQL = (
    f"WITH {DUMP_EDGES_CTE} SELECT count(*) AS lines, count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS bad_lines, "
    "count(*) FILTER (WHERE src IS NULL OR dst IS NULL) = 0 AS accepted FROM f"
)
EDGE_DUMP_MERGE_SQL = (
    f"WITH {EDGES_CTE}, {DUMP_EDGES_CTE}, t AS (SELECT src, dst, true AS a, false AS b FROM e "
    "UNION ALL SELECT src, dst, false, true FROM d) "
    "SELECT src AS user_id, dst AS follower_id, bool_or(a) AS in_snapshot, bool_or(b) AS in_dump FROM t GROUP BY src, dst"
)
