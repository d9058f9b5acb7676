"""Follower counts, degrees and the dump parsers.

These are the follower-count jobs of the original batch programs: rows per account in the typed
snapshot, token and line counts over the raw dump with their text report formats, and the
parsers that turn the dump into typed follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import degrees
from follownet.plans.sql_common import DUMP_EDGES_CTE, EDGES_CTE
from follownet.operators.edges import as_edges, endpoints
from follownet.session import work_path
from follownet.sources import lines as L
from follownet.sources import sinks
from follownet.sources.tables import read_edge_lines, read_edges


def follower_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ``user_id`` (column 0) of the snapshot, copies and self-follows included."""
    return degrees.count_rows_by(read_edges(spark, folder), "user_id", "user_id", "follower_count")


def following_count_dset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows per ``follower_id`` (column 1), nulls as one group, written as one headerless CSV file."""
    counts = degrees.count_rows_by(
        read_edges(spark, folder), "follower_id", "user_id", "follower_count", keep_null=True
    )
    out = out or work_path(spark, "following_count_dset")
    sinks.write_single_csv(counts, out)
    return sinks.read_csv(spark, out, "user_id long, follower_count long")


def follower_count_mr(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Token-key counts of the raw dump, written as ``key<TAB>count`` part files sorted by key."""
    keys = L.token_keys(read_edge_lines(spark, folder))
    counts = keys.groupBy(F.col("key").alias("user_id")).agg(F.count(F.lit(1)).alias("follower_count"))
    out = out or work_path(spark, "follower_count_mr")
    sinks.write_delimited(counts, out, "user_id", "follower_count", sep="\t", sort_keys=True)
    back = sinks.read_delimited(spark, out, sep="\t")
    return back.select(F.col("key").alias("user_id"), F.col("value").alias("follower_count"))


def follower_count_spark(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Line counts by the text before the first comma, written as ``(key,count)`` part files."""
    keys = L.line_keys(read_edge_lines(spark, folder))
    counts = keys.groupBy(F.col("key").alias("user_id")).agg(F.count(F.lit(1)).alias("follower_count"))
    out = out or work_path(spark, "follower_count_spark")
    sinks.write_tuple_text(counts, out, "user_id", "follower_count")
    back = sinks.read_tuple_text(spark, out)
    return back.select(F.col("key").alias("user_id"), F.col("value").alias("follower_count"))


def tokenize_edge_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One integer id per whitespace token of the dump (its first comma field)."""
    return L.tokenize_ids(read_edge_lines(spark, folder))


def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed follows parsed from the dump; malformed lines dropped."""
    return L.parse_edge_lines(read_edge_lines(spark, folder))


def edge_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return endpoints(as_edges(read_edges(spark, folder)))


def degree_table(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.degree_table(as_edges(read_edges(spark, folder)))


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.adjacency_list(as_edges(read_edges(spark, folder)))


def two_hop_cardinality_mr(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact two-hop path count of the whole parsed dump, written as one ``Cardinality= N`` line."""
    parsed = as_edges(L.parse_edge_lines(read_edge_lines(spark, folder)))
    total = degrees.two_hop_cardinality(parsed)
    out = out or work_path(spark, "two_hop_cardinality")
    sinks.write_labelled(total, "cardinality", "Cardinality= ", out)
    return sinks.read_labelled(spark, out, "Cardinality= ", "cardinality")


# Reference SQL stating each job's result (DuckDB, tables registered as views).
FOLLOWER_COUNT_SQL = (
    "SELECT user_id, count(*) AS follower_count FROM edges WHERE user_id IS NOT NULL GROUP BY user_id"
)
FOLLOWING_COUNT_DSET_SQL = "SELECT follower_id AS user_id, count(*) AS follower_count FROM edges GROUP BY follower_id"
_TOKENS = (
    "t AS (SELECT unnest(regexp_split_to_array(value, '[ \\t\\r\\n\\f]+')) AS token FROM edge_lines), "
    "k AS (SELECT split_part(token, ',', 1) AS key FROM t WHERE token <> '')"
)
FOLLOWER_COUNT_MR_SQL = f"WITH {_TOKENS} SELECT key AS user_id, count(*) AS follower_count FROM k GROUP BY key"
FOLLOWER_COUNT_SPARK_SQL = (
    "SELECT split_part(value, ',', 1) AS user_id, count(*) AS follower_count FROM edge_lines GROUP BY 1"
)
TOKENIZE_EDGE_IDS_SQL = (
    f"WITH {_TOKENS} SELECT TRY_CAST(key AS BIGINT) AS user_id FROM k "
    "WHERE regexp_matches(key, '^[+-]?[0-9]+$') AND TRY_CAST(key AS BIGINT) IS NOT NULL"
)
PARSE_EDGE_LINES_SQL = f"WITH {DUMP_EDGES_CTE} SELECT src AS user_id, dst AS follower_id FROM d"
EDGE_ENDPOINTS_SQL = (
    f"WITH {EDGES_CTE} SELECT src AS user_id, 'from' AS direction, src, dst FROM e "
    "UNION ALL SELECT dst, 'to', src, dst FROM e"
)
DEGREE_TABLE_SQL = (
    f"WITH {EDGES_CTE}, v AS (SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e) "
    "SELECT id AS user_id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree, "
    "(sum(i) * sum(o))::BIGINT AS paths_through FROM v GROUP BY id"
)
ADJACENCY_LIST_SQL = (
    f"WITH {EDGES_CTE} SELECT src AS user_id, list(dst ORDER BY dst) AS follower_ids FROM e GROUP BY src"
)
TWO_HOP_CARDINALITY_MR_SQL = (
    f"WITH {DUMP_EDGES_CTE}, i AS (SELECT dst AS v, count(*) AS n FROM d GROUP BY dst), "
    "o AS (SELECT src AS v, count(*) AS n FROM d GROUP BY src) "
    "SELECT coalesce(sum(i.n * o.n), 0)::BIGINT AS cardinality FROM i JOIN o USING (v)"
)
