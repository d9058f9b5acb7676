"""Triangle jobs: capped closed-walk and closed-path counts, whole-graph and simple-graph counts.

The capped jobs keep the original programs' id caps and report formats; they differ in how the
joins run (salted shuffle or a size-checked broadcast), never in their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from follownet.operators import triangles as T
from follownet.operators.edges import as_edges, cap_ids, multiplicity, simple_edges
from follownet.operators.paths import path_tally
from follownet.plans.sql_common import DUMP_EDGES_CTE, EDGES_CTE, LINKS_CTE, SIMPLE_CTE, closed_paths_sql, closed_walks_sql
from follownet.session import cut_lineage, work_path
from follownet.sources import lines as L
from follownet.sources import sinks
from follownet.sources.tables import read_edge_lines, read_edges

WIDE_CAP = 10_000
NARROW_CAP = 500


def _dump_edges(spark: SparkSession, folder: str, max_id: int, inclusive: bool = False) -> DataFrame:
    return cap_ids(as_edges(L.parse_edge_lines(read_edge_lines(spark, folder))), max_id, inclusive)


def _snapshot_edges(spark: SparkSession, folder: str, max_id: int | None = None) -> DataFrame:
    return cap_ids(as_edges(read_edges(spark, folder)), max_id)


def _finish_with_answer(spark: SparkSession, result: DataFrame, count_col: str, name: str, out: str | None) -> DataFrame:
    """Publish ``count_col`` as an observed metric, write ``Answer :<TAB>triangles``, return the row."""
    observation = Observation(f"{name}_counter")
    observed = result.observe(observation, F.sum(count_col).alias(count_col))
    out = out or work_path(spark, name)
    sinks.write_labelled(observed, "triangles", "Answer :\t", f"{out}/answer")
    counter = observation.get[count_col]
    if counter is None:
        counter = 0
    return spark.createDataFrame([(int(counter), int(counter) // 3)], f"{count_col} long, triangles long")


def triangle_count_mr_semi(spark: SparkSession, folder: str, max_id: int = WIDE_CAP, out: str | None = None) -> DataFrame:
    """Closed paths ``S`` among dump ids below the cap, in two jobs joined by staged files.

    Job 1 stages the two-hop path tally ``a,c,n`` (paths from ``a`` to ``c``); job 2 reads it
    back, keeps pairs closed by an edge ``c -> a`` and counts. ``S`` is published as an observed
    metric, and ``S div 3`` is written as one ``Answer :<TAB>N`` line.
    """
    out = out or work_path(spark, "triangle_count_mr_semi")
    weights = cut_lineage(multiplicity(_dump_edges(spark, folder, max_id)), "weights")
    first, second = T._pruned_weights(weights)
    staged = f"{out}/paths"
    path_tally(first, weighted=first, second=second).select("a", "c", "n_paths").write.option("header", "false").csv(staged)
    tally = sinks.read_csv(spark, staged, "a long, c long, n_paths long")
    closing = weights.select(F.col("dst").alias("a"), F.col("src").alias("c"))
    closed = tally.join(closing, ["a", "c"], "left_semi")
    result = closed.agg(F.coalesce(F.sum("n_paths"), F.lit(0)).cast("long").alias("closed_paths")).select(
        "closed_paths", F.expr("closed_paths div 3").alias("triangles")
    )
    return _finish_with_answer(spark, result, "closed_paths", "triangle_count_mr_semi", out)


def triangle_count_mr_replicated(spark: SparkSession, folder: str, max_id: int = WIDE_CAP, out: str | None = None) -> DataFrame:
    """Closed paths ``S`` among dump ids up to the cap inclusive, by size-checked broadcast joins.

    Each closed path counts once (not once per out-edge of its start).
    """
    edges = _dump_edges(spark, folder, max_id, inclusive=True)
    result = T.closed_path_count(edges, strategy="broadcast")
    return _finish_with_answer(spark, result, "closed_paths", "triangle_count_mr_replicated", out)


def triangle_count_rdd_shuffle(spark: SparkSession, folder: str, max_id: int = WIDE_CAP, out: str | None = None) -> DataFrame:
    """Closed walks ``W`` among dump ids below 10000 by (salted) shuffle joins; writes the triangle count once."""
    counted = cut_lineage(T.closed_walk_count(_dump_edges(spark, folder, max_id), strategy="salted"))
    sinks.write_labelled(counted, "triangles", "", f"{out or work_path(spark, 'triangle_count_rdd_shuffle')}/count")
    return counted


def triangle_count_rdd_broadcast(spark: SparkSession, folder: str, max_id: int = NARROW_CAP) -> DataFrame:
    """Closed walks ``W`` among dump ids below 500, broadcasting the edge set once its size is checked."""
    return T.closed_walk_count(_dump_edges(spark, folder, max_id), strategy="broadcast")


def triangle_count_ds_broadcast(spark: SparkSession, folder: str, max_id: int = NARROW_CAP) -> DataFrame:
    """Closed walks ``W`` among dump ids below 500 with broadcast joins (size checked first)."""
    return T.closed_walk_count(_dump_edges(spark, folder, max_id), strategy="broadcast")


def triangle_count_ds_shuffle(spark: SparkSession, folder: str, max_id: int = WIDE_CAP, out: str | None = None) -> DataFrame:
    """Flagship: closed walks among snapshot ids below 10000.

    Writes every matched walk as an ``a,d,p,q`` line into one headerless CSV file and the count as
    one ``TriangleCount<N>`` line, and returns ``(closed_walks, triangles)`` read back from the walk
    file.
    """
    edges = _snapshot_edges(spark, folder, max_id)
    out = out or work_path(spark, "triangle_count_ds_shuffle")
    sinks.write_single_csv(T.closed_walk_rows(edges), f"{out}/walks")
    walks = sinks.read_csv(spark, f"{out}/walks", "a long, d long, p long, q long")
    result = walks.agg(F.count(F.lit(1)).alias("closed_walks")).select(
        "closed_walks", F.expr("closed_walks div 3").alias("triangles")
    )
    sinks.write_labelled(result, "triangles", "TriangleCount", f"{out}/count")
    return result


def triangle_count_whole_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Closed walks over the whole snapshot with no cap, by degree-ordered enumeration."""
    return T.whole_graph_closed_walks(_snapshot_edges(spark, folder))


def simple_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.directed_triangle_count(simple_edges(_snapshot_edges(spark, folder)))


def undirected_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return T.undirected_triangle_count(simple_edges(_snapshot_edges(spark, folder)))


def triangles_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return T.directed_triangles_per_account(simple_edges(_snapshot_edges(spark, folder)))


def local_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    return T.local_clustering(simple_edges(_snapshot_edges(spark, folder)))


def global_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    return T.global_transitivity(simple_edges(_snapshot_edges(spark, folder)))


def _dump_cap(max_id: int, op: str = "<") -> str:
    return f"{DUMP_EDGES_CTE}, k AS (SELECT * FROM d WHERE src {op} {max_id} AND dst {op} {max_id})"


_SNAPSHOT_CAP = f"{EDGES_CTE}, k AS (SELECT * FROM e WHERE src < {WIDE_CAP} AND dst < {WIDE_CAP})"
# Directed 3-cycles of the simple graph, one row per rotation.
_CYCLES = (
    "cyc AS (SELECT x.src AS a, y.src AS b, z.src AS c FROM s x JOIN s y ON x.dst = y.src "
    "JOIN s z ON y.dst = z.src AND z.dst = x.src)"
)
_UTRI = "tri AS (SELECT p.x AS a, p.y AS b, q.y AS c FROM u p JOIN u q ON p.y = q.x JOIN u r ON r.x = p.x AND r.y = q.y)"
_UDEG = "deg AS (SELECT v AS account_id, count(*) AS degree FROM (SELECT x AS v FROM u UNION ALL SELECT y FROM u) GROUP BY v)"

# Reference SQL stating each job's result (DuckDB, tables registered as views).
TRIANGLE_COUNT_MR_SEMI_SQL = closed_paths_sql(_dump_cap(WIDE_CAP), "k")
TRIANGLE_COUNT_MR_REPLICATED_SQL = closed_paths_sql(_dump_cap(WIDE_CAP, "<="), "k")
TRIANGLE_COUNT_RDD_SHUFFLE_SQL = closed_walks_sql(_dump_cap(WIDE_CAP), "k")
TRIANGLE_COUNT_RDD_BROADCAST_SQL = closed_walks_sql(_dump_cap(NARROW_CAP), "k")
TRIANGLE_COUNT_DS_BROADCAST_SQL = closed_walks_sql(_dump_cap(NARROW_CAP), "k")
TRIANGLE_COUNT_DS_SHUFFLE_SQL = closed_walks_sql(_SNAPSHOT_CAP, "k")
TRIANGLE_COUNT_WHOLE_GRAPH_SQL = closed_walks_sql(EDGES_CTE, "e")
SIMPLE_TRIANGLE_COUNT_SQL = f"WITH {SIMPLE_CTE}, {_CYCLES} SELECT (count(*) // 3)::BIGINT AS triangles FROM cyc"
UNDIRECTED_TRIANGLE_COUNT_SQL = f"WITH {LINKS_CTE}, {_UTRI} SELECT count(*)::BIGINT AS triangles FROM tri"
TRIANGLES_PER_ACCOUNT_SQL = (
    f"WITH {SIMPLE_CTE}, {_CYCLES} SELECT a AS account_id, count(*)::BIGINT AS triangles FROM cyc GROUP BY a"
)
LOCAL_CLUSTERING_COEFFICIENT_SQL = (
    f"WITH {LINKS_CTE}, {_UTRI}, {_UDEG}, "
    "per AS (SELECT v, count(*) AS links FROM (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY v) "
    "SELECT account_id, degree, coalesce(links, 0)::BIGINT AS links, "
    "2.0 * coalesce(links, 0) / (degree * (degree - 1)) AS coefficient "
    "FROM deg LEFT JOIN per ON per.v = deg.account_id WHERE degree >= 2"
)
GLOBAL_TRANSITIVITY_SQL = (
    f"WITH {LINKS_CTE}, {_UTRI}, {_UDEG}, "
    "t AS (SELECT count(*)::BIGINT AS triangles FROM tri), "
    "c AS (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS connected_triples FROM deg) "
    "SELECT triangles, connected_triples, "
    "CASE WHEN connected_triples > 0 THEN 3.0 * triangles / connected_triples END AS transitivity FROM t, c"
)
