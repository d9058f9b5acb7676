"""Per-account counts: followers, degrees, adjacency, and the two-hop path total.

All counts are grouped aggregations; Spark runs a partial count in each map task before the
shuffle, so a hub account sends one partial row per task, not one row per follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.operators.edges import endpoints, vertices


def count_rows_by(df: DataFrame, key: str, alias: str, count_alias: str, keep_null: bool = False) -> DataFrame:
    """Rows per value of ``key`` (copies counted). A null key is one group only if ``keep_null``."""
    src = df if keep_null else df.where(F.col(key).isNotNull())
    return src.groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(count_alias))


def degree_table(edges: DataFrame) -> DataFrame:
    """``(user_id, in_degree, out_degree, paths_through)`` for every end of an edge.

    One scan emits a ``from`` and a ``to`` row per edge; one aggregation counts both degrees.
    ``paths_through = in_degree * out_degree`` is the number of two-hop paths with that middle.
    """
    tagged = endpoints(edges)
    return (
        tagged.groupBy("user_id")
        .agg(
            F.count_if(F.col("direction") == "to").alias("in_degree"),
            F.count_if(F.col("direction") == "from").alias("out_degree"),
        )
        .withColumn("paths_through", F.col("in_degree") * F.col("out_degree"))
    )


def two_hop_cardinality(edges: DataFrame) -> DataFrame:
    """Exact number of two-hop paths ``a->b->c`` without running the join: sum of in x out."""
    return degree_table(edges).agg(
        F.coalesce(F.sum("paths_through"), F.lit(0)).cast("long").alias("cardinality")
    )


def adjacency_list(edges: DataFrame) -> DataFrame:
    """``(user_id, follower_ids)``: every edge target of each source, sorted, copies repeated.

    Copies are first collapsed to ``(src, dst, copies)`` by a map-side partial count, so the
    per-source collection holds one entry per distinct follower; the final array is expanded
    back to one element per row.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    grouped = pairs.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "copies"))).alias("runs")
    )
    expanded = F.flatten(
        F.transform("runs", lambda r: F.array_repeat(r["dst"], r["copies"].cast("int")))
    )
    return grouped.select(F.col("src").alias("user_id"), expanded.alias("follower_ids"))


def distinct_followers(simple: DataFrame) -> DataFrame:
    """``(user_id, followers)`` over the simple graph."""
    return simple.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))


def following_counts(simple: DataFrame) -> DataFrame:
    """``(account_id, following)``: distinct accounts each follower follows."""
    return simple.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("following"))


def top_followed(simple: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with most distinct followers, ties to the smaller id, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge.
    """
    top = distinct_followers(simple).orderBy(F.desc("followers"), F.asc("user_id")).limit(k)
    ranked = Window.orderBy(F.desc("followers"), F.asc("user_id"))
    return top.select(F.row_number().over(ranked).alias("rank"), "user_id", "followers")


def follower_distribution(edges: DataFrame, simple: DataFrame) -> DataFrame:
    """How many accounts have each distinct-follower count; accounts without followers count as 0."""
    accounts = vertices(edges)
    counts = accounts.join(
        distinct_followers(simple).withColumnRenamed("user_id", "id"), "id", "left"
    ).select(F.coalesce("followers", F.lit(0)).cast("long").alias("followers"))
    return counts.groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))
