"""Edge-list views and file round trips: capped subgraphs, reversed edges, raw walk rows.

These expose the building blocks of the path and triangle jobs on their own, so a user can list
or export the intermediate tables (for example to check a cap or stage edges as CSV).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import paths, triangles
from follownet.operators.edges import as_edges, cap_ids, reverse
from follownet.plans.sql_common import EDGES_CTE
from follownet.session import work_path
from follownet.sources import lines as L
from follownet.sources.tables import read_edge_lines, read_edges

CAP = 10_000


def _named(df: DataFrame) -> DataFrame:
    return df.select(F.col("src").alias("user_id"), F.col("dst").alias("follower_id"))


def capped_edges(spark: SparkSession, folder: str, max_id: int = CAP) -> DataFrame:
    """Snapshot edges with both ids below ``max_id``: the induced subgraph the capped jobs use."""
    return _named(cap_ids(as_edges(read_edges(spark, folder)), max_id))


def capped_edges_inclusive(spark: SparkSession, folder: str, max_id: int = CAP) -> DataFrame:
    """Snapshot edges with both ids at most ``max_id``."""
    return _named(cap_ids(as_edges(read_edges(spark, folder)), max_id, inclusive=True))


def reversed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot edge with its ends swapped (copies and self-follows kept)."""
    return _named(reverse(as_edges(read_edges(spark, folder))))


def two_hop_paths_broadcast(spark: SparkSession, folder: str, max_id: int = 500) -> DataFrame:
    """Two-hop paths among ids below ``max_id`` with the second hop broadcast once its size is checked."""
    edges = cap_ids(as_edges(read_edges(spark, folder)), max_id)
    return paths.two_hop(edges, "broadcast")


def closed_walk_rows(spark: SparkSession, folder: str, max_id: int = CAP) -> DataFrame:
    """Every closed walk among ids below ``max_id`` as ``(a, d, p, q)``: path ``a => d``, edge ``p -> q``."""
    return triangles.closed_walk_rows(cap_ids(as_edges(read_edges(spark, folder)), max_id))


def edges_csv_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export non-null snapshot edges as headerless ``src,dst`` CSV and read them back typed."""
    out = out or work_path(spark, "edges_csv")
    as_edges(read_edges(spark, folder)).write.option("header", "false").csv(out)
    return _named(L.read_edges_csv(spark, out))


def dump_text_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the raw dump as text files and scan them back, one row per line, bytes unchanged."""
    out = out or work_path(spark, "dump_text")
    read_edge_lines(spark, folder).write.option("lineSep", "\n").text(out)
    return L.read_lines(spark, out)


_CAPPED = f"{EDGES_CTE}, k AS (SELECT * FROM e WHERE src < {CAP} AND dst < {CAP})"

# Reference SQL stating each job's result (DuckDB, tables registered as views).
CAPPED_EDGES_SQL = f"WITH {_CAPPED} SELECT src AS user_id, dst AS follower_id FROM k"
CAPPED_EDGES_INCLUSIVE_SQL = (
    f"WITH {EDGES_CTE} SELECT src AS user_id, dst AS follower_id FROM e WHERE src <= {CAP} AND dst <= {CAP}"
)
REVERSED_EDGES_SQL = f"WITH {EDGES_CTE} SELECT dst AS user_id, src AS follower_id FROM e"
TWO_HOP_PATHS_BROADCAST_SQL = (
    f"WITH {EDGES_CTE}, k AS (SELECT * FROM e WHERE src < 500 AND dst < 500) "
    "SELECT x.src AS a, x.dst AS b, y.dst AS c FROM k x JOIN k y ON x.dst = y.src"
)
CLOSED_WALK_ROWS_SQL = (
    f"WITH {_CAPPED}, p AS (SELECT x.src AS a, y.dst AS c FROM k x JOIN k y ON x.dst = y.src) "
    "SELECT p.a, p.c AS d, k.src AS p, k.dst AS q FROM p JOIN k ON k.src = p.c AND k.dst = p.a"
)
EDGES_CSV_ROUND_TRIP_SQL = f"WITH {EDGES_CTE} SELECT src AS user_id, dst AS follower_id FROM e"
DUMP_TEXT_ROUND_TRIP_SQL = "SELECT value FROM edge_lines"
