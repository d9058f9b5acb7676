"""Plan shape: filters reach the scan, the cardinality runs no join, nothing runs Python per row."""

import os

import pytest

from follownet.plans import counts, events, paths, profiles, triangles


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cap_is_pushed_to_the_scan(spark, data_root):
    df = paths.two_hop_paths(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(follower_id), LessThan(user_id,10000), LessThan(follower_id,10000)]" in plan


def test_cardinality_has_no_join(spark, data_root):
    from follownet.operators.degrees import two_hop_cardinality
    from follownet.operators.edges import as_edges
    from follownet.sources.tables import read_edges

    df = two_hop_cardinality(as_edges(read_edges(spark, os.path.join(data_root, "sf0.001"))))
    assert "Join" not in _optimized(df)


def test_scan_reads_only_needed_columns(spark, data_root):
    df = profiles.followers_by_language(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:bigint>" in plan
    assert "ReadSchema: struct<account_id:bigint,crawled_at:timestamp,lang:string>" in plan


@pytest.mark.parametrize(
    "job",
    [counts.follower_count, counts.degree_table, paths.path_closure_tally, triangles.triangle_count_whole_graph,
      events.apply_follow_events, events.quick_unfollows,
     triangles.local_clustering_coefficient],
)
def test_no_python_rows_or_cartesian_products(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_hot_keys_are_salted(spark, data_root):
    plan = _plan(paths.two_hop_paths(spark, os.path.join(data_root, "sf0.01")))
    assert "_salt" in plan


def test_broadcast_falls_back_beyond_the_limit(spark, monkeypatch):
    from conftest import edge_df
    from follownet.operators import paths as P
    from follownet.operators.edges import as_edges

    edges = as_edges(edge_df(spark, [(i, i + 1) for i in range(50)]))
    assert "BroadcastHashJoin" in _plan(P.two_hop(edges, "broadcast"))
    monkeypatch.setattr(P, "BROADCAST_ROW_LIMIT", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(P.two_hop(edges, "broadcast"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [b" not in plan and "SortMergeJoin" in plan
    assert P.two_hop(edges, "broadcast").count() == 49
