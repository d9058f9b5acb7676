"""Estimates stay within their stated error of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from follownet.plans import sketches, triangles
from follownet.operators import degrees
from follownet.operators.edges import as_edges, simple_edges
from follownet.sources.tables import read_edges


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_triangle_estimate_within_error(spark, data_root):
    path = _folder(data_root)
    exact = triangles.simple_triangle_count(spark, path).first()[0]
    est = sketches.approx_triangle_count(spark, path).first()[0]
    assert abs(est - exact) <= 0.10 * exact


def test_triangle_estimate_when_sampled(spark, data_root):
    from follownet.operators.sketches import approx_directed_triangles

    simple = simple_edges(as_edges(read_edges(spark, _folder(data_root))))
    from follownet.operators.triangles import directed_triangle_count

    exact = directed_triangle_count(simple).first()[0]
    for seed in (1, 2, 3):
        assert abs(approx_directed_triangles(simple, seed=seed).first()[0] - exact) <= 0.1 * exact


def test_quantiles_rank_error(spark, data_root):
    path = _folder(data_root)
    counts = sorted(r[0] for r in degrees.distinct_followers(simple_edges(as_edges(read_edges(spark, path)))).select("followers").collect())
    n = len(counts)
    for row in sketches.approx_follower_quantiles(spark, path).collect():
        p, value = row["percentile"], row["followers"]
        lo = sum(1 for c in counts if c < value)
        hi = sum(1 for c in counts if c <= value)
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_heavy_hitters_bounds(spark, data_root):
    path = _folder(data_root)
    rows = read_edges(spark, path).where(F.col("user_id").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("user_id").count().collect()}
    got = {r[0]: r[1] for r in sketches.approx_heavy_followed(spark, path).collect()}
    assert all(k in got for k, v in exact.items() if v > 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(v - exact[k]) <= 0.0001 * n for k, v in got.items())


def test_distinct_accounts_in_dump(spark, data_root):
    import duckdb

    from follownet.plans.sql_common import DUMP_EDGES_CTE

    path = _folder(data_root)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW edge_lines AS SELECT * FROM read_parquet('{path}/edge_lines.parquet')")
    exact = con.execute(f"WITH {DUMP_EDGES_CTE} SELECT count(DISTINCT v) FROM (SELECT src AS v FROM d UNION ALL SELECT dst FROM d)").fetchone()[0]
    est = sketches.approx_distinct_accounts_in_dump(spark, path).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_bernoulli_sample_size(spark, data_root):
    path = _folder(data_root)
    edges = read_edges(spark, path)
    n = edges.count()
    m = edges.where(F.col("user_id") == 42).count()
    sample = sketches.follow_sample(spark, path)
    k = sample.count()
    k42 = sample.where(F.col("user_id") == 42).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
    assert abs(k42 - 0.01 * m) <= 4 * math.sqrt(0.01 * m)
    # Every sampled row is an input row.
    assert sample.exceptAll(edges).count() == 0
