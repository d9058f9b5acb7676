"""Closed walks and triangles.

Quantities, with ``m(x, y)`` the number of edge rows ``x -> y``:

* closed walks ``W = sum m(a,b) m(b,c) m(c,a)`` over all ordered ``(a, b, c)``; vertices may repeat;
* closed paths ``S = sum m(a,b) m(b,c) [m(c,a) > 0]``: copies of the closing edge do not multiply;
* directed triangles of the simple graph: cycles of three distinct accounts, each counted once.

Capped jobs (ids below a bound) join the two-hop path tally with the closing edges. Uncapped
counts use degree ordering: every undirected link points from the endpoint of lower
``(degree, id)`` to the higher one, and a triangle is found once, along the path
``low -> middle -> high``. A hub has no (or few) higher neighbours, so it never becomes the middle
of a large fan of paths; the work is bounded by ``O(links^1.5)`` and spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import multiplicity, undirected_links, weighted_links
from follownet.operators.paths import _join
from follownet.operators.skew import hot_keys, salted_join
from follownet.session import cut_lineage

# Largest number of edges that may be broadcast to every task.
BROADCAST_EDGE_LIMIT = 2_000_000


def _closing(edges: DataFrame) -> DataFrame:
    """Edges keyed as the path they close: edge ``c -> a`` keyed ``(a, c)``."""
    return edges.select(F.col("dst").alias("a"), F.col("src").alias("c"))


def closed_walk_rows(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """One row ``(a, d, p, q)`` per closed walk: path ``a -> b -> d`` closed by edge ``p -> q``.

    ``p = d`` and ``q = a``; each rotation of a triangle is its own row. Walks are counted per pair
    of ends first, and rows are repeated only where an edge closes them.
    """
    m = _weights(edges)
    closed = closed_tally(edges, checked_strategy(m, strategy), m)
    rows = repeated(closed, F.col("n_paths") * F.col("n_closing"))
    return rows.select("a", F.col("c").alias("d"), F.col("c").alias("p"), F.col("a").alias("q"))


def closed_path_rows(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """Two-hop paths ``(a, b, c)`` for which some edge ``c -> a`` exists (a semi join)."""
    m = _weights(edges)
    strategy = checked_strategy(m, strategy)
    paths = _weighted_paths(m, strategy).join(_closing(m), ["a", "c"], "left_semi")
    return repeated(paths, F.col("m1") * F.col("m2")).select("a", "b", "c")


def repeated(df: DataFrame, times: Column, block: int = 10_000) -> DataFrame:
    """Every row of ``df`` as often as ``times`` says, in blocks, so that no array grows with the count."""
    blocks = df.withColumn("_times", times).withColumn("_block", F.explode(F.expr(f"sequence(0L, (_times - 1) div {block})")))
    return blocks.withColumn(
        "_copy", F.explode(F.expr(f"sequence(1L, least({block}L, _times - _block * {block}))"))
    ).select(*df.columns)


def _weighted_paths(m: DataFrame, strategy: str) -> DataFrame:
    """Distinct paths ``(a, b, c)`` that may close, with the copies ``m1`` and ``m2`` of their edges."""
    first, second = _pruned_weights(m)
    m1 = first.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("copies").alias("m1"))
    m2 = second.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("copies").alias("m2"))
    return _join(m1, m2, ["b"], strategy, checked=True)


def _pruned_weights(m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted edges for the two path hops, keeping only edges that can lie on a closed walk.

    A first hop ``a -> b`` needs an edge into ``a``; a second hop ``b -> c`` needs an edge out of
    ``c``. Both tests are semi joins; they drop no closed walk.
    """
    has_in = m.select(F.col("dst").alias("src")).distinct()
    has_out = m.select(F.col("src").alias("dst")).distinct()
    first = m.join(has_in, "src", "left_semi")
    second = m.join(has_out, "dst", "left_semi")
    return first, second


def closed_tally(edges: DataFrame, strategy: str = "salted", weights: DataFrame | None = None) -> DataFrame:
    """``(a, c, n_paths, n_closing)`` restricted to pairs closed by at least one edge.

    ``weights`` is the edge multiplicity table if the caller has already materialised it.
    """
    m = weights if weights is not None else multiplicity(edges)
    paths = _weighted_paths(m, strategy).groupBy("a", "c").agg(F.sum(F.col("m1") * F.col("m2")).alias("n_paths"))
    closing = m.select(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("copies").alias("n_closing"))
    if strategy == "broadcast":
        return paths.join(F.broadcast(closing), ["a", "c"])
    return paths.join(closing, ["a", "c"])


def checked_strategy(weights: DataFrame, strategy: str, limit: int = BROADCAST_EDGE_LIMIT) -> str:
    """Keep ``broadcast`` only if the edge table to ship fits under ``limit`` rows; else salt."""
    if strategy != "broadcast":
        return strategy
    return "broadcast" if weights.count() <= limit else "salted"


def _weights(edges: DataFrame) -> DataFrame:
    """The edge multiplicity table, written once: the count jobs read it several times."""
    return cut_lineage(multiplicity(edges), "weights")


def closed_walk_count(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """One row ``(closed_walks, triangles)``: ``W`` and ``W div 3``."""
    m = _weights(edges)
    strategy = checked_strategy(m, strategy)
    total = closed_tally(edges, strategy, m).agg(
        F.coalesce(F.sum(F.col("n_paths") * F.col("n_closing")), F.lit(0)).cast("long").alias("closed_walks")
    )
    return total.select("closed_walks", F.expr("closed_walks div 3").alias("triangles"))


def closed_path_count(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """One row ``(closed_paths, triangles)``: ``S`` and ``S div 3``."""
    m = _weights(edges)
    strategy = checked_strategy(m, strategy)
    total = closed_tally(edges, strategy, m).agg(
        F.coalesce(F.sum("n_paths"), F.lit(0)).cast("long").alias("closed_paths")
    )
    return total.select("closed_paths", F.expr("closed_paths div 3").alias("triangles"))


def closed_paths_by_start(edges: DataFrame, strategy: str = "salted") -> DataFrame:
    """``(user_id, closed_paths)``: closed paths per start account, for accounts with any."""
    return (
        closed_tally(edges, strategy, _weights(edges))
        .groupBy(F.col("a").alias("user_id"))
        .agg(F.sum("n_paths").alias("closed_paths"))
    )


# ---------------------------------------------------------------------------------------------
# Degree-ordered triangle enumeration (no id cap).


def _oriented(links: DataFrame) -> DataFrame:
    """Orient weighted links ``(x, y, m_xy, m_yx)`` from lower to higher ``(degree, id)``.

    Returns ``(lo, hi, f, b, rank)`` with ``f = m(lo, hi)``, ``b = m(hi, lo)`` and the degree of ``hi`` as
    ``rank``, and the links' other columns.
    """
    others = [c for c in links.columns if c not in ("x", "y", "m_xy", "m_yx")]
    degree = (
        links.select(F.explode(F.array("x", "y")).alias("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    with_x = salted_join(links, degree.select(F.col("v").alias("x"), F.col("d").alias("dx")), ["x"])
    with_y = salted_join(with_x, degree.select(F.col("v").alias("y"), F.col("d").alias("dy")), ["y"], hot=hot_keys(links, ["y"]), detect=False)
    x_low = F.col("dx") <= F.col("dy")  # ties go to the smaller id, and x < y always
    return with_y.select(
        F.when(x_low, F.col("x")).otherwise(F.col("y")).alias("lo"),
        F.when(x_low, F.col("y")).otherwise(F.col("x")).alias("hi"),
        F.when(x_low, F.col("m_xy")).otherwise(F.col("m_yx")).alias("f"),
        F.when(x_low, F.col("m_yx")).otherwise(F.col("m_xy")).alias("b"),
        F.greatest("dx", "dy").alias("rank"),
        *others,
    )


def _higher_neighbours(links: DataFrame) -> DataFrame:
    """``(lo, his, links)``: each account's higher neighbours in degree order, and what is known of the link to each."""
    up, timed = _oriented(links), "since" in links.columns
    link = F.struct("f", "b", *(["since", "until"] if timed else []))
    if timed:  # one entry for each neighbour, with all the times of the link
        up, link = up.groupBy("lo", "hi").agg(F.max("rank").alias("rank"), F.collect_list(link).alias("link")), F.col("link")
    ordered = up.groupBy("lo").agg(F.sort_array(F.collect_list(F.struct("rank", "hi", link.alias("link")))).alias("all"))
    return ordered.select("lo", F.col("all.hi").alias("his"), F.col("all.link").alias("links"))


def linked_triples(links: DataFrame, written: bool = False, wedge: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every undirected triangle once, as ``v < u < w`` in degree order with the weights of its links.

    ``f1, b1`` are ``m(v,u), m(u,v)``; ``f2, b2`` belong to ``u, w`` and ``f3, b3`` to ``v, w`` alike.
    ``links`` is :func:`weighted_links` output; it and the lists of higher neighbours are each written once,
    since every later step reads them more than once. If links carry ``since`` and ``until`` (the end is not
    included), a triangle stands for each time that all three have in common, in columns of these names.
    ``wedge(w)`` is a condition on ``w`` and the columns ``v, u`` that paths must meet before the search for
    a closing link.

    There are many more paths over two links than links, so paths do not travel: ``v`` sends each higher
    neighbour ``u`` the list of those above ``u``, and ``u`` keeps the ones that it is linked to as well.
    """
    if not written:
        links = cut_lineage(links, "links")
    timed = "since" in links.columns
    lists = cut_lineage(_higher_neighbours(links), "neighbours")
    sent = lists.select(F.col("lo").alias("v"), F.posexplode("his").alias("at", "u"), "his").where("at < size(his) - 1").select(
        "v", "u", F.expr("slice(his, at + 2, size(his))").alias("ws")
    )
    if wedge is not None:
        sent = sent.withColumn("ws", F.filter("ws", wedge)).where("size(ws) > 0")
    hot = hot_keys(lists.select(F.explode("his").alias("u")), ["u"])
    met = salted_join(sent, lists.select(F.col("lo").alias("u"), "his", "links"), ["u"], hot=hot, detect=False)

    def link(to: str, n: int) -> Column:
        return F.expr(f"element_at(links, int(array_position(his, {to})))").alias(f"link{n}")

    closed = met.select("v", "u", "his", "links", F.explode(F.array_intersect("ws", "his")).alias("w")).select("v", "u", "w", link("w", 2))
    known = closed.join(lists.withColumnRenamed("lo", "v"), "v").select("v", "u", "w", "link2", link("u", 1), link("w", 3))
    if timed:
        for n in (1, 2, 3):
            known = known.withColumn(f"link{n}", F.explode(f"link{n}"))
    weights = [F.col(f"link{n}.{c}").alias(f"{c}{n}") for n in (1, 2, 3) for c in "fb"]
    if not timed:
        return known.select("v", "u", "w", *weights)
    since, until = F.greatest(*(f"link{n}.since" for n in (1, 2, 3))), F.least(*(f"link{n}.until" for n in (1, 2, 3)))
    return known.where(since < until).select("v", "u", "w", *weights, since.alias("since"), until.alias("until"))


#: Directed triangles in both senses, from the columns of :func:`linked_triples`.
CLOCKWISE, ANTICLOCKWISE = "f1 * f2 * b3", "f3 * b2 * b1"


def triangle_rows(links: DataFrame, written: bool = False, wedge: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every undirected triangle once, as ``(v, u, w, cw, ccw)``.

    ``v < u < w`` in degree order; ``cw = m(v,u) m(u,w) m(w,v)`` and ``ccw = m(v,w) m(w,u) m(u,v)``
    weigh its two directed orientations. See :func:`linked_triples` for the arguments.
    """
    triples = linked_triples(links, written, wedge)
    return triples.select("v", "u", "w", F.expr(CLOCKWISE).alias("cw"), F.expr(ANTICLOCKWISE).alias("ccw"))


def whole_graph_closed_walks(edges: DataFrame) -> DataFrame:
    """``W`` over the whole multigraph, via degree-ordered triangles plus self-loop terms.

    ``W = 3 * sum(cw + ccw) + 3 * sum_{p<q} m(p,q) m(q,p) (m(p,p) + m(q,q)) + sum_p m(p,p)^3``:
    walks on three distinct accounts come in three rotations; walks that revisit an account use a
    self-loop once (three rotations) or three times.
    """
    links = cut_lineage(weighted_links(edges), "links")
    distinct_part = triangle_rows(links, written=True).select(
        (F.col("cw") + F.col("ccw")).alias("t"), F.lit(0).cast("long").alias("l2"), F.lit(0).cast("long").alias("l3")
    )
    loops = (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("p"))
        .agg(F.count(F.lit(1)).alias("l"))
    )
    mutual = links.where((F.col("m_xy") > 0) & (F.col("m_yx") > 0))
    # Only links that touch a self-follow count here, once for each end that has one.
    at_x, at_y = (salted_join(mutual, loops.withColumnRenamed("p", end), [end]).select("m_xy", "m_yx", "l") for end in "xy")
    two_vertex = at_x.unionByName(at_y).select(
        F.lit(0).cast("long").alias("t"),
        (F.col("m_xy") * F.col("m_yx") * F.col("l")).alias("l2"),
        F.lit(0).cast("long").alias("l3"),
    )
    one_vertex = loops.select(
        F.lit(0).cast("long").alias("t"), F.lit(0).cast("long").alias("l2"), (F.col("l") * F.col("l") * F.col("l")).alias("l3")
    )
    # Three partial sums combined by one global aggregate (a bag union, not a join).
    terms = distinct_part.unionByName(two_vertex).unionByName(one_vertex)
    walks = (F.lit(3) * F.coalesce(F.sum("t"), F.lit(0)) + F.lit(3) * F.coalesce(F.sum("l2"), F.lit(0))
             + F.coalesce(F.sum("l3"), F.lit(0))).cast("long")
    return terms.agg(walks.alias("closed_walks")).select(
        "closed_walks", F.expr("closed_walks div 3").alias("triangles")
    )


def directed_triangle_count(simple: DataFrame) -> DataFrame:
    """Directed 3-cycles on distinct accounts of the simple graph, each once: ``triangles``."""
    rows = triangle_rows(weighted_links(simple))
    return rows.agg(F.coalesce(F.sum(F.col("cw") + F.col("ccw")), F.lit(0)).cast("long").alias("triangles"))


def directed_triangles_per_account(simple: DataFrame) -> DataFrame:
    """``(account_id, triangles)``: directed 3-cycles each account lies on."""
    rows = triangle_rows(weighted_links(simple)).withColumn("n", F.col("cw") + F.col("ccw"))
    members = rows.where(F.col("n") > 0).select(
        F.explode(F.array("v", "u", "w")).alias("account_id"), "n"
    )
    return members.groupBy("account_id").agg(F.sum("n").cast("long").alias("triangles"))


def undirected_triangle_count(simple: DataFrame) -> DataFrame:
    """Sets of three accounts pairwise linked in either direction: ``triangles``."""
    links = undirected_links(simple).withColumn("m_xy", F.lit(1)).withColumn("m_yx", F.lit(1))
    return triangle_rows(links).agg(F.count(F.lit(1)).alias("triangles"))


def undirected_degrees(simple: DataFrame) -> DataFrame:
    """``(account_id, degree)``: distinct linked accounts in the undirected view."""
    links = undirected_links(simple)
    return (
        links.select(F.explode(F.array("x", "y")).alias("account_id"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def local_clustering(simple: DataFrame) -> DataFrame:
    """``(account_id, degree, links, coefficient)`` for accounts with degree of at least 2."""
    links = undirected_links(simple).withColumn("m_xy", F.lit(1)).withColumn("m_yx", F.lit(1))
    per_vertex = (
        triangle_rows(links)
        .select(F.explode(F.array("v", "u", "w")).alias("account_id"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    degrees = undirected_degrees(simple).where(F.col("degree") >= 2)
    joined = degrees.join(per_vertex, "account_id", "left").withColumn(
        "links", F.coalesce("links", F.lit(0)).cast("long")
    )
    d = F.col("degree").cast("double")
    return joined.select(
        "account_id", "degree", "links",
        (F.lit(2.0) * F.col("links") / (d * (d - 1))).alias("coefficient"),
    )


def global_transitivity(simple: DataFrame) -> DataFrame:
    """One row: ``triangles``, ``connected_triples`` and ``transitivity = 3 t / triples``."""
    links = undirected_links(simple).withColumn("m_xy", F.lit(1)).withColumn("m_yx", F.lit(1))
    tri = triangle_rows(links).select(F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("c"))
    triples = undirected_degrees(simple).select(
        F.lit(0).cast("long").alias("t"), F.expr("degree * (degree - 1) div 2").alias("c")
    )
    both = tri.unionByName(triples).agg(
        F.coalesce(F.sum("t"), F.lit(0)).alias("triangles"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("connected_triples"),
    )
    return both.select(
        "triangles", "connected_triples",
        F.when(F.col("connected_triples") > 0, F.lit(3.0) * F.col("triangles") / F.col("connected_triples")).alias("transitivity"),
    )
