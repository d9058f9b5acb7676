"""Approximate counts with bounded memory: HyperLogLog sketches, quantile summaries, sampling.

All sketches are Spark aggregate functions, so they merge partially in every task before the
shuffle and never hold a whole group's values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators import triangles as T
from follownet.operators.edges import weighted_links
from follownet.operators.skew import salted_join

# HyperLogLog precision for the per-account sketches: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Sketches that travel along every follow are smaller: 2^12 buckets, 4 KB, about 1.6% standard error.
TRAVELLING_LG_K = 12


def approx_distinct_followers(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(user_id, followers_estimate)`` from an HLL sketch over follow rows (no distinct pass).

    The sketch keeps exact coupon lists while a set is small and switches to ``2^lg_k`` buckets
    as it grows, so memory per account stays bounded and small counts stay exact.
    """
    real = edges.where(F.col("src") != F.col("dst"))
    return real.groupBy(F.col("src").alias("user_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst", lg_k)).cast("double").alias("followers_estimate")
    )


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float], accuracy: int = 100_000) -> DataFrame:
    """``(percentile, <column>)`` rows from a Greenwald-Khanna summary; rank error ``1/accuracy``."""
    agg = values.agg(F.percentile_approx(column, probabilities, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("percentile"), F.col("q").alias("value"))
    return agg.select(F.explode(pairs).alias("z")).select(
        F.col("z.percentile").alias("percentile"), F.col("z.value").cast("long").alias(column)
    )


def heavy_keys(df: DataFrame, key: str, share: float, tracked: int = 100_000) -> DataFrame:
    """Keys holding more than ``share`` of the non-null rows, with their estimated row counts.

    One pass: a frequent-items sketch of at most ``tracked`` keys and the row count come from the
    same aggregate. Keys above three quarters of ``share`` are reported, midway into the tolerance.
    """
    cut = share * 0.75
    seen = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {math.ceil(1 / cut)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return seen.select(F.explode("top").alias("t"), "total").where(F.col("t.count") > cut * F.col("total")).select(
        F.col("t.item").alias(key), F.col("t.count").alias("rows_estimate")
    )


def approx_two_hop_reach(simple: DataFrame, lg_k: int = TRAVELLING_LG_K) -> DataFrame:
    """``(account_id, reach_estimate)`` by merging HLL sketches instead of listing two-hop pairs.

    Each account ``c`` gets a sketch of the accounts it follows. The reach of ``a`` is the union of
    the sketches of the accounts ``a`` follows, less one when ``a`` is in that union itself, which
    happens exactly when ``a`` has a mutual follow.
    """
    following = simple.groupBy(F.col("dst").alias("c")).agg(
        F.hll_sketch_agg(F.col("src"), lg_k).alias("sketch")
    )
    follows = simple.select(F.col("dst").alias("a"), F.col("src").alias("c"))
    merged = salted_join(follows, following, ["c"]).groupBy("a").agg(
        F.hll_union_agg("sketch", True).alias("u")
    )
    back = simple.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = simple.join(back, ["src", "dst"], "left_semi").select(F.col("dst").alias("a")).distinct()
    flagged = merged.join(mutual.withColumn("self", F.lit(1)), "a", "left")
    estimate = F.hll_sketch_estimate("u").cast("double") - F.coalesce("self", F.lit(0))
    return flagged.select(F.col("a").alias("account_id"), estimate.alias("reach_estimate")).where(
        F.col("reach_estimate") > 0.5
    )


def approx_directed_triangles(simple: DataFrame, one_in: int = 2, seed: int = 7) -> DataFrame:
    """Estimated directed 3-cycles of the simple graph from one in ``one_in`` of its wedges.

    Wedges are drawn by a hash of their accounts before the join that looks for the closing link,
    and the count is scaled back. The relative error is about ``sqrt((one_in - 1) / triangles)``.
    """
    rows = T.triangle_rows(weighted_links(simple), wedge=lambda w: F.pmod(F.xxhash64("v", "u", w, F.lit(seed)), F.lit(one_in)) == 0)
    return rows.agg((F.coalesce(F.sum(F.col("cw") + F.col("ccw")), F.lit(0)) * one_in).cast("double").alias("triangles_estimate"))


def approx_distinct_ids(edges: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct ids at either end of the edges (HLL, about 0.4% error)."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("accounts_estimate")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 20260301) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (seeded, so retries agree)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
