"""Approximate jobs: per-account distinct counts, quantiles, heavy hitters, reach, triangles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import degrees
from follownet.operators import sketches as S
from follownet.operators.edges import as_edges, simple_edges
from follownet.sources import lines as L
from follownet.sources.tables import read_edge_lines, read_edges

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _simple(spark: SparkSession, folder: str) -> DataFrame:
    return simple_edges(as_edges(read_edges(spark, folder)))


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_followers(as_edges(read_edges(spark, folder)))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    counts = degrees.distinct_followers(_simple(spark, folder))
    return S.approx_quantiles(counts, "followers", QUANTILES)


def approx_heavy_followed(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    return S.heavy_keys(read_edges(spark, folder).select("user_id"), "user_id", share)


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_two_hop_reach(_simple(spark, folder))


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_directed_triangles(_simple(spark, folder))


def approx_distinct_accounts_in_dump(spark: SparkSession, folder: str) -> DataFrame:
    parsed = as_edges(L.parse_edge_lines(read_edge_lines(spark, folder)))
    return S.approx_distinct_ids(parsed)


def follow_sample(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return S.bernoulli_sample(read_edges(spark, folder), fraction).select(
        F.col("user_id"), F.col("follower_id")
    )
