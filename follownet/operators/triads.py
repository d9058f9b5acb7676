"""The triad census: how often each of the sixteen patterns of follows among three accounts occurs.

Only triangles are enumerated. Triples with two links follow from the accounts' numbers of links of
each kind, less those that lie in triangles; triples with one link or none follow from the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.operators.edges import weighted_links
from follownet.operators.triangles import linked_triples
from follownet.session import cut_lineage

#: One-way and mutual links of each pattern.
LINKS = {
    "003": (0, 0), "012": (1, 0), "102": (0, 1), "021D": (2, 0), "021U": (2, 0), "021C": (2, 0), "111D": (1, 1), "111U": (1, 1),
    "030T": (3, 0), "030C": (3, 0), "201": (0, 2), "120D": (2, 1), "120U": (2, 1), "120C": (2, 1), "210": (1, 2), "300": (0, 3),
}
#: Open patterns by the two links at their middle account, and how often these two meet in each closed pattern.
OPEN = {
    "021D": ("one_way_out * (one_way_out - 1) / 2", {"120D": 1, "030T": 1}),
    "021U": ("one_way_in * (one_way_in - 1) / 2", {"120U": 1, "030T": 1}),
    "021C": ("one_way_in * one_way_out", {"120C": 1, "030T": 1, "030C": 3}),
    "111D": ("mutual * one_way_in", {"210": 1, "120D": 2, "120C": 1}),
    "111U": ("mutual * one_way_out", {"210": 1, "120U": 2, "120C": 1}),
    "201": ("mutual * (mutual - 1) / 2", {"300": 3, "210": 1}),
}
#: The pattern of a triangle, from the follows that start and end at each of its accounts.
CLOSED = """case f1 + b1 + f2 + b2 + f3 + b3
    when 6 then '300' when 5 then '210'
    when 4 then case when least(b1 + b3, f1 + b2, f2 + f3) = 0 then '120D' when least(f1 + f3, b1 + f2, b2 + b3) = 0 then '120U' else '120C' end
    else if(least(f1 + f3, b1 + f2, b2 + b3) = 0, '030T', '030C') end"""


def triad_census(accounts: DataFrame, simple: DataFrame) -> DataFrame:
    """``(triad, triads)``: sixteen rows, zeros included, over all triples of ``accounts(id)``.

    Only totals reach the caller's process: a row for each closed pattern and one of sums over accounts.
    """
    links = cut_lineage(weighted_links(simple), "links")
    closed = linked_triples(links, written=True).groupBy(F.expr(CLOSED).alias("triad")).count().collect()
    found = dict.fromkeys(LINKS, 0) | {row["triad"]: row["count"] for row in closed}

    ends = links.select(F.expr("stack(2, x, m_xy, m_yx, y, m_yx, m_xy) as (id, out, back)"))
    kinds = {"mutual": "out = back", "one_way_out": "out > back", "one_way_in": "out < back"}
    per_account = ends.groupBy("id").agg(*(F.count_if(F.expr(rule)).cast("decimal(18,0)").alias(kind) for kind, rule in kinds.items()))
    sums = per_account.agg(
        *(F.coalesce(F.sum(F.expr(pairs).cast("decimal(38,0)")), F.lit(0)).alias(triad) for triad, (pairs, _) in OPEN.items()),
        *(F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in ("one_way_out", "mutual")),
    ).first()
    for triad, (_, inside) in OPEN.items():
        found[triad] = int(sums[triad]) - sum(times * found[other] for other, times in inside.items())
    n = accounts.select("id").distinct().count()
    totals = int(sums["one_way_out"]), int(sums["mutual"]) // 2
    for kind, triad in enumerate(("012", "102")):
        found[triad] = totals[kind] * (n - 2) - sum(LINKS[other][kind] * found[other] for other in found if sum(LINKS[other]) > 1)
    found["003"] = n * (n - 1) * (n - 2) // 6 - sum(found.values())
    rows = [(triad, str(count)) for triad, count in found.items()]
    return simple.sparkSession.createDataFrame(rows, "triad string, triads string").select("triad", F.col("triads").cast("decimal(38,0)"))
