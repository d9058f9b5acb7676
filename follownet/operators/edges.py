"""Edge-list views of the follow table.

Two views are used throughout:

* the *multigraph*: every non-null row is an edge ``src -> dst`` (``user_id -> follower_id``);
  copies and self-follows stay;
* the *simple graph*: distinct non-null pairs without self-follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_edges(df: DataFrame, src: str = "user_id", dst: str = "follower_id") -> DataFrame:
    """Rows with both ends non-null as ``(src, dst)``; copies and self-loops kept."""
    return (
        df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def cap_ids(edges: DataFrame, max_id: int | None, inclusive: bool = False) -> DataFrame:
    """Induced subgraph on ids below ``max_id`` (or up to it when ``inclusive``).

    The comparison reaches the Parquet scan as a pushed filter.
    """
    if max_id is None:
        return edges
    if inclusive:
        return edges.where((F.col("src") <= max_id) & (F.col("dst") <= max_id))
    return edges.where((F.col("src") < max_id) & (F.col("dst") < max_id))


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def endpoints(edges: DataFrame) -> DataFrame:
    """Two rows per edge: ``from`` under its source and ``to`` under its target, in one scan."""
    return edges.select(
        F.expr("stack(2, src, 'from', dst, 'to') AS (user_id, direction)"), "src", "dst"
    )


def multiplicity(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with ``copies``; the partial aggregate runs map-side."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs without self-loops."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(x, y)`` with ``x < y`` linked by an edge in either direction."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("x"),
            F.greatest("src", "dst").alias("y"),
        )
        .distinct()
    )


def weighted_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``x < y`` with the copy counts of both directions: ``m_xy``, ``m_yx``."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("x"),
            F.greatest("src", "dst").alias("y"),
            (F.col("src") < F.col("dst")).alias("forward"),
        )
        .groupBy("x", "y")
        .agg(
            F.count_if("forward").alias("m_xy"),
            F.count_if(~F.col("forward")).alias("m_yx"),
        )
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once: ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
