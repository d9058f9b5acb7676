"""Connected components of an undirected edge list by alternating star contractions.

Every round rewires the edges twice, each time with one aggregation and one join:

* large star: a node links its larger neighbours to the smallest node it can see;
* small star: a node links its smaller neighbours, and itself, to the smallest of them.

The edge list never grows, and ends as one star per component whose centre is the smallest node.
The number of rounds follows the logarithm of a component's length, so long chains end quickly;
there is no cap on rounds. In a giant component nearly every link has the same centre, so the smallest
neighbours are written before the links are joined with them: Spark then knows both sizes, ships the
small table whole, or splits the links of a hot centre among several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import cut_lineage, remove_own_folder


def _fingerprint(edges: DataFrame) -> tuple:
    """A row count and an order-free checksum: two equal edge sets agree on both."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to ``low``, the smallest it can see."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(edges: DataFrame, low: DataFrame) -> DataFrame:
    moved = edges.join(low, "u").where(F.col("v") != F.col("_m")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return moved.unionByName(low.select("u", F.col("_m").alias("v"))).distinct()


def _rewired(edges: DataFrame) -> DataFrame:
    """Both stars, each step written; what only led there is deleted."""
    spark = edges.sparkSession
    seen = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("_l"))
    widest = cut_lineage(seen.groupBy("_l.u").agg(F.min("_l.v").alias("_m")).select("u", F.least("u", "_m").alias("_m")))
    large = cut_lineage(_large_star(edges, widest))
    low = cut_lineage(large.groupBy("u").agg(F.min("v").alias("_m")))
    small = cut_lineage(_small_star(large, low))
    for old in (widest, large, low):
        remove_own_folder(spark, old)
    return small


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link: the smallest node reachable from it.

    ``links`` has two columns of one orderable type, in any direction, repeats and self-links
    included (both are ignored, as are links with a null end).
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        current = _rewired(edges)
        now = _fingerprint(current)
        remove_own_folder(edges.sparkSession, edges)
        edges = current
        if now == seen:
            break
        seen = now
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
