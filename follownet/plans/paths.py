"""Two-hop path listings and tallies over the snapshot, with the original id caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.operators import paths, triangles
from follownet.operators.edges import as_edges, cap_ids
from follownet.plans.sql_common import DUMP_EDGES_CTE, EDGES_CTE
from follownet.session import work_path
from follownet.sources import lines as L
from follownet.sources import sinks
from follownet.sources.tables import read_edge_lines, read_edges

PATH_CAP = 10_000


def _capped(spark: SparkSession, folder: str, max_id: int, inclusive: bool = False) -> DataFrame:
    return cap_ids(as_edges(read_edges(spark, folder)), max_id, inclusive)


def two_hop_paths(spark: SparkSession, folder: str, max_id: int = PATH_CAP) -> DataFrame:
    return paths.two_hop(_capped(spark, folder, max_id))


def adjacent_edge_pairs(spark: SparkSession, folder: str, max_id: int = PATH_CAP) -> DataFrame:
    return paths.adjacent_edge_pairs(_capped(spark, folder, max_id))


def closed_paths_semi(spark: SparkSession, folder: str, max_id: int = PATH_CAP) -> DataFrame:
    return triangles.closed_path_rows(_capped(spark, folder, max_id))


def closed_paths_per_account(spark: SparkSession, folder: str, max_id: int = PATH_CAP) -> DataFrame:
    """Closed paths per start account, with the inclusive cap of the replicated-join program."""
    return triangles.closed_paths_by_start(_capped(spark, folder, max_id, inclusive=True))


def path_closure_tally(spark: SparkSession, folder: str, max_id: int = PATH_CAP) -> DataFrame:
    return paths.closure_tally(_capped(spark, folder, max_id))


def two_hop_staging_mr(spark: SparkSession, folder: str, max_id: int = PATH_CAP, out: str | None = None) -> DataFrame:
    """Stage ``a,c`` endpoint lines of every capped two-hop path of the parsed dump, read them back."""
    edges = cap_ids(as_edges(L.parse_edge_lines(read_edge_lines(spark, folder))), max_id)
    out = out or work_path(spark, "two_hop_staging")
    sinks.write_pairs(paths.two_hop(edges).select("a", "c"), out)
    return sinks.read_pairs(spark, out)


def _capped_cte(max_id: int = PATH_CAP, op: str = "<") -> str:
    return f"{EDGES_CTE}, k AS (SELECT * FROM e WHERE src {op} {max_id} AND dst {op} {max_id})"


_PATHS = "p AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM k x JOIN k y ON x.dst = y.src)"

# Reference SQL stating each job's result (DuckDB, tables registered as views).
TWO_HOP_PATHS_SQL = f"WITH {_capped_cte()}, {_PATHS} SELECT a, b, c FROM p"
ADJACENT_EDGE_PAIRS_SQL = (
    f"WITH {_capped_cte()}, {_PATHS} SELECT a AS first_src, b AS first_dst, b AS second_src, c AS second_dst FROM p"
)
CLOSED_PATHS_SEMI_SQL = (
    f"WITH {_capped_cte()}, {_PATHS} SELECT a, b, c FROM p "
    "WHERE EXISTS (SELECT 1 FROM k WHERE k.src = p.c AND k.dst = p.a)"
)
CLOSED_PATHS_PER_ACCOUNT_SQL = (
    f"WITH {_capped_cte(op='<=')}, {_PATHS} SELECT a AS user_id, count(*) AS closed_paths FROM p "
    "WHERE EXISTS (SELECT 1 FROM k WHERE k.src = p.c AND k.dst = p.a) GROUP BY a"
)
PATH_CLOSURE_TALLY_SQL = (
    f"WITH {_capped_cte()}, {_PATHS}, t AS (SELECT a, c, 1 AS path, 0 AS closing FROM p "
    "UNION ALL SELECT dst, src, 0, 1 FROM k) "
    "SELECT a, c, sum(path)::BIGINT AS n_paths, sum(closing)::BIGINT AS n_closing FROM t GROUP BY a, c"
)
TWO_HOP_STAGING_MR_SQL = (
    f"WITH {DUMP_EDGES_CTE}, k AS (SELECT * FROM d WHERE src < {PATH_CAP} AND dst < {PATH_CAP}), {_PATHS} "
    "SELECT a, c FROM p"
)
