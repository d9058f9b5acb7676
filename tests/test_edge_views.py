"""Views of the follow table on one small graph, against results worked out by hand."""

import pytest

from conftest import EDGE_SCHEMA, edge_df
from follownet.operators.components import connected_components
from follownet.operators.degrees import adjacency_list
from follownet.operators.edges import as_edges, endpoints, reverse
from follownet.operators.paths import adjacent_edge_pairs
from follownet.plans import paths
from follownet.sources.lines import read_edges_csv

#: A follow twice, a follow both ways, a self-follow, and rows with a null.
FOLLOWS = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 3), (None, 1), (1, None)]


def rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.fixture()
def edges(spark):
    return as_edges(edge_df(spark, FOLLOWS))


def test_followers_are_listed_in_order_with_repeats(edges):
    assert rows(adjacency_list(edges)) == [(1, (2, 2)), (2, (1, 3)), (3, (3,))]


def test_both_ends_of_every_edge_are_tagged(edges):
    assert rows(endpoints(edges)) == [
        (1, "from", 1, 2), (1, "from", 1, 2), (1, "to", 2, 1), (2, "from", 2, 1), (2, "from", 2, 3),
        (2, "to", 1, 2), (2, "to", 1, 2), (3, "from", 3, 3), (3, "to", 2, 3), (3, "to", 3, 3),
    ]


def test_reversed_edges(edges):
    assert rows(reverse(edges)) == [(1, 2), (2, 1), (2, 1), (3, 2), (3, 3)]


def test_adjacent_edges_pair_up(edges):
    assert rows(adjacent_edge_pairs(edges)) == [
        (1, 2, 2, 1), (1, 2, 2, 1), (1, 2, 2, 3), (1, 2, 2, 3), (2, 1, 1, 2), (2, 1, 1, 2), (2, 3, 3, 3), (3, 3, 3, 3),
    ]


def test_staged_paths_are_read_back(spark, folder_of, tmp_path):
    folder = folder_of(edges=(FOLLOWS, EDGE_SCHEMA), edge_lines=([(f"{a},{b}",) for a, b in FOLLOWS], "value string"))
    staged = paths.two_hop_staging_mr(spark, folder, out=str(tmp_path / "staged"))
    assert rows(staged) == [(1, 1), (1, 1), (1, 3), (1, 3), (2, 2), (2, 2), (2, 3), (3, 3)]


def test_csv_files_are_read_as_edges(spark, tmp_path):
    (tmp_path / "edges.csv").write_text("1,2\n-5,1152921504606846976\n")
    assert rows(read_edges_csv(spark, str(tmp_path / "edges.csv"))) == [(-5, 1 << 60), (1, 2)]


def test_a_star_is_one_component(spark):
    links = spark.range(1, 200_000).selectExpr("id a", "0L b").unionByName(spark.range(1).selectExpr("300000L a", "300001L b"))
    found = connected_components(links).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 200_000), (300_000, 2)}
