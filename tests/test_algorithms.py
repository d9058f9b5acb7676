"""Iterative graph algorithms against plain-Python references on the odd tables and small graphs."""

import os

import duckdb
import pytest

import graph_reference as G
from conftest import edge_df


@pytest.fixture(scope="module")
def odd_graph(data_root):
    path = os.path.join(data_root, "odd")
    rows = duckdb.sql(
        f"SELECT user_id, follower_id FROM read_parquet('{path}/edges.parquet') "
        "WHERE user_id IS NOT NULL AND follower_id IS NOT NULL"
    ).fetchall()
    ids = {a for a, _ in rows} | {b for _, b in rows}
    pairs = sorted({(a, b) for a, b in rows if a != b})
    return path, ids, pairs


def _as_dict(df, value=1):
    return {r[0]: r[value] for r in df.collect()}


def _close(got, expected, rel, floor=0.0):
    keys = {k for k, v in expected.items() if v > floor} | {k for k, v in got.items() if v > floor}
    bad = [k for k in keys if k not in got or k not in expected or abs(got[k] - expected[k]) > rel * abs(expected[k])]
    return bad


def test_steps_do_not_move_edges(spark):
    from follownet.operators.skew import PlacedRows

    placed = PlacedRows(edge_df(spark, [(i % 5, i) for i in range(100)]), "user_id")
    plan = placed.join(spark.range(5).withColumnRenamed("id", "user_id"))._jdf.queryExecution().executedPlan().toString()
    before_cached_edges = plan.split("InMemoryRelation")[0]
    assert before_cached_edges.count("Exchange hashpartitioning") <= 1
    placed.release()
