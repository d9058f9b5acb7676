"""Two-hop paths ``a -> b -> c`` and their tallies.

The path join matches ``e1.dst = e2.src`` on the middle account. In a follower graph the heavy
side is ``e2``: a popular account is the source of many edges. The default strategy salts that
side's hot keys (:func:`follownet.operators.skew.salted_join`); ``shuffle`` forces a plain
sort-merge join and ``broadcast`` ships the second side to every task, which callers may only ask
for once its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import multiplicity
from follownet.operators.skew import salted_join

STRATEGIES = ("salted", "shuffle", "broadcast", "auto")
# Most rows a join may ship to every task as a broadcast side.
BROADCAST_ROW_LIMIT = 2_000_000


def _join(
    first: DataFrame, second: DataFrame, on: list[str], strategy: str, how: str = "inner", checked: bool = False
) -> DataFrame:
    """Join ``first`` (light side) with ``second`` (heavy side) by ``strategy``.

    ``broadcast`` counts ``second`` first (unless the caller already did, ``checked``) and falls
    back to the salted shuffle join when it holds more than ``BROADCAST_ROW_LIMIT`` rows.
    """
    if strategy == "broadcast" and not checked and second.count() > BROADCAST_ROW_LIMIT:
        strategy = "salted"
    if strategy == "salted":
        joined = salted_join(second, first, on, "inner" if how == "inner" else how)
        return joined
    if strategy == "shuffle":
        return first.join(second.hint("merge"), on, how)
    if strategy == "broadcast":
        return first.join(F.broadcast(second), on, how)
    if strategy == "auto":
        return first.join(second, on, how)
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


def two_hop(edges: DataFrame, strategy: str = "salted", checked: bool = False) -> DataFrame:
    """Every ordered pair of edge rows ``(a->b, b->c)`` as ``(a, b, c)``, copies multiplied."""
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return _join(first, second, ["b"], strategy, checked=checked).select("a", "b", "c")


def adjacent_edge_pairs(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """Pairs of edges where the first ends where the second starts, both kept whole."""
    return two_hop(edges, strategy).select(
        F.col("a").alias("first_src"),
        F.col("b").alias("first_dst"),
        F.col("b").alias("second_src"),
        F.col("c").alias("second_dst"),
    )


def path_tally(
    edges: DataFrame,
    strategy: str = "salted",
    weighted: DataFrame | None = None,
    second: DataFrame | None = None,
) -> DataFrame:
    """``(a, c, n_paths)``: number of two-hop paths from ``a`` to ``c`` with multiplicity.

    Copies are collapsed to weights ``(src, dst, copies)`` before the join, and the products are
    summed per endpoint pair by a partial aggregate in the join's own stage, so no path row is
    ever shuffled. ``weighted`` / ``second`` give ready weights for the first / second hop.
    """
    m = weighted if weighted is not None else multiplicity(edges)
    m2 = second if second is not None else m
    first = m.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("copies").alias("m1"))
    second = m2.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("copies").alias("m2"))
    joined = _join(first, second, ["b"], strategy)
    return joined.groupBy("a", "c").agg(F.sum(F.col("m1") * F.col("m2")).alias("n_paths"))


def closure_tally(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """``(a, c, n_paths, n_closing)``: paths ``a => c`` and edges ``c -> a`` per ordered pair.

    A tagged bag union of the path tally and the reversed edges, counted per key in one shuffle.
    """
    paths = path_tally(edges, strategy).select(
        "a", "c", "n_paths", F.lit(0).cast("long").alias("n_closing")
    )
    closing = edges.select(
        F.col("dst").alias("a"),
        F.col("src").alias("c"),
        F.lit(0).cast("long").alias("n_paths"),
        F.lit(1).cast("long").alias("n_closing"),
    )
    return (
        paths.unionByName(closing)
        .groupBy("a", "c")
        .agg(F.sum("n_paths").alias("n_paths"), F.sum("n_closing").alias("n_closing"))
    )
