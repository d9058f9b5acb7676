"""Paths, closed walks and triangles on hand-made graphs and seeded random multigraphs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import edge_df
from follownet.operators import degrees, paths, triangles
from follownet.operators.edges import as_edges, cap_ids, simple_edges, weighted_links

# name: (edges, P two-hop paths, W closed walks, S closed paths)
SMALL_CASES = {
    "golden": ([(1, 2), (2, 3), (3, 1), (4, 5), (5, 6)], 4, 3, 3),
    "transitive": ([(1, 2), (2, 3), (1, 3)], 1, 0, 0),
    "mutual_pair": ([(1, 2), (2, 1)], 2, 0, 0),
    "mutual_triple": ([(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], 12, 6, 6),
    "duplicate": ([(1, 2), (1, 2), (2, 3), (3, 1)], 5, 6, 5),
    "self_loop": ([(1, 1)], 1, 1, 1),
    "three_loops": ([(1, 1), (2, 2), (3, 3)], 3, 3, 3),
    "loop_and_pair": ([(1, 1), (1, 2), (2, 1)], 5, 4, 4),
    "fan_out": ([(1, 2), (2, 3), (3, 1), (1, 4), (1, 5), (1, 6)], 6, 3, 3),
    "empty": ([], 0, 0, 0),
}
STRATEGIES = ["salted", "shuffle", "broadcast", "auto"]


def _edges(spark, pairs):
    return as_edges(edge_df(spark, pairs))


@pytest.mark.parametrize("name", sorted(SMALL_CASES))
def test_small_case_counts(spark, name):
    pairs, p, w, s = SMALL_CASES[name]
    e = _edges(spark, pairs)
    assert degrees.two_hop_cardinality(e).first()["cardinality"] == p
    assert triangles.closed_walk_count(e).first()["closed_walks"] == w
    assert triangles.closed_walk_count(e).first()["triangles"] == w // 3
    assert triangles.whole_graph_closed_walks(e).first()["closed_walks"] == w
    assert triangles.closed_path_count(e).first()["closed_paths"] == s
    assert triangles.closed_walk_rows(e).count() == w
    assert triangles.closed_path_rows(e).count() == s


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_strategies_agree_on_duplicate_case(spark, strategy):
    e = _edges(spark, SMALL_CASES["duplicate"][0])
    assert paths.two_hop(e, strategy).count() == 5
    assert triangles.closed_walk_count(e, strategy).first()["closed_walks"] == 6
    assert triangles.closed_path_count(e, strategy).first()["closed_paths"] == 5
    assert triangles.closed_walk_rows(e, strategy).count() == 6
    assert triangles.closed_path_rows(e, strategy).count() == 5


def test_golden_walk_rows(spark):
    e = _edges(spark, SMALL_CASES["golden"][0])
    rows = sorted(tuple(r) for r in triangles.closed_walk_rows(e).collect())
    assert rows == [(1, 3, 3, 1), (2, 1, 1, 2), (3, 2, 2, 3)]


def test_cap_boundary(spark):
    e = _edges(spark, [(1, 2), (2, 10), (10, 1)])
    assert triangles.closed_walk_count(cap_ids(e, 10)).first()["closed_walks"] == 0
    assert triangles.closed_walk_count(cap_ids(e, 10, inclusive=True)).first()["closed_walks"] == 3


def test_fan_out_is_not_overcounted(spark):
    e = _edges(spark, SMALL_CASES["fan_out"][0])
    per_start = triangles.closed_paths_by_start(e)
    assert per_start.agg(F.sum("closed_paths")).first()[0] == 3


def test_large_hub_product_is_exact(spark):
    hub = 0
    pairs = [(i, hub) for i in range(1, 3001)] + [(hub, i) for i in range(3001, 6001)]
    e = _edges(spark, pairs)
    assert degrees.two_hop_cardinality(e).first()["cardinality"] == 3000 * 3000


def test_simple_triangle_kinds(spark):
    mutual = simple_edges(_edges(spark, SMALL_CASES["mutual_triple"][0]))
    transitive = simple_edges(_edges(spark, SMALL_CASES["transitive"][0]))
    assert triangles.directed_triangle_count(mutual).first()[0] == 2
    assert triangles.undirected_triangle_count(mutual).first()[0] == 1
    assert triangles.directed_triangle_count(transitive).first()[0] == 0
    assert triangles.undirected_triangle_count(transitive).first()[0] == 1


def _brute(pairs):
    m = Counter(pairs)
    nodes = {v for pair in pairs for v in pair}
    p = w = s = 0
    for a, b, c in itertools.product(nodes, repeat=3):
        ab, bc, ca = m[(a, b)], m[(b, c)], m[(c, a)]
        p += ab * bc
        w += ab * bc * ca
        s += ab * bc * (1 if ca else 0)
    simple = {(a, b) for a, b in pairs if a != b}
    directed = sum(
        1 for a, b, c in itertools.permutations(sorted({v for e in simple for v in e}), 3)
        if (a, b) in simple and (b, c) in simple and (c, a) in simple
    ) // 3
    return p, w, s, directed


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_multigraphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(12))
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    pairs += pairs[:8]  # repeated rows
    p, w, s, directed = _brute(pairs)
    e = _edges(spark, pairs)
    assert degrees.two_hop_cardinality(e).first()[0] == p
    assert paths.two_hop(e).count() == p
    assert triangles.closed_walk_count(e).first()[0] == w
    assert triangles.whole_graph_closed_walks(e).first()[0] == w
    assert triangles.closed_path_count(e).first()[0] == s
    deg = degrees.degree_table(e).agg(F.sum("in_degree"), F.sum("out_degree")).first()
    assert deg[0] == deg[1] == len(pairs)
    tally = paths.closure_tally(e)
    assert tally.agg(F.sum(F.col("n_paths") * F.col("n_closing"))).first()[0] == (w or None)
    assert triangles.directed_triangle_count(simple_edges(e)).first()[0] == directed
    # Reversing every edge keeps P and W.
    rev = _edges(spark, [(b, a) for a, b in pairs])
    assert triangles.whole_graph_closed_walks(rev).first()[0] == w
    assert degrees.two_hop_cardinality(rev).first()[0] == p


def test_partition_count_does_not_change_results(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(15), rng.randrange(15)) for _ in range(80)]
    e = _edges(spark, pairs)
    base = triangles.closed_walk_count(e).first()[0]
    assert triangles.closed_walk_count(e.repartition(7)).first()[0] == base
    assert triangles.closed_walk_count(e.coalesce(1)).first()[0] == base


def test_no_join_makes_a_row_for_each_path_over_two_links(spark, monkeypatch):
    everyone = [(a, b) for a in range(12) for b in range(12) if a < b]
    links = weighted_links(edge_df(spark, everyone).toDF("src", "dst"))
    made, join = [], triangles.salted_join

    def counted(*args, **options):
        result = join(*args, **options)
        made.append(result.count())
        return result

    monkeypatch.setattr(triangles, "salted_join", counted)
    assert triangles.triangle_rows(links).count() == 220
    assert max(made) <= len(everyone)
