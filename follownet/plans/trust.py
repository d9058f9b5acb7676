"""Trust and privacy: rings of accounts that prop each other up, and the erasure of closed accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators import algorithms as A
from follownet.operators.components import connected_components
from follownet.operators.edges import as_edges, simple_edges
from follownet.operators.profiles import latest_profiles
from follownet.operators.skew import salted_join
from follownet.session import cut_lineage, work_path
from follownet.sources.tables import read_profiles, read_table
from follownet.sources.versioned import write_version


def spam_ring_detection(spark: SparkSession, folder: str, young_since: str = "2026-03-01T00:00:00Z", friends: int = 4) -> DataFrame:
    """Members of groups of new accounts that follow each other more than everybody else.

    Friends are new accounts that follow each other. A group is what holds together among those with
    at least ``friends`` friends within the groups, and a ring if most of its follows stay inside.
    """
    follows = cut_lineage(simple_edges(as_edges(read_table(spark, folder, "signup_follows"))))
    young = read_table(spark, folder, "signups").where(F.col("created_at") >= F.lit(young_since).cast("timestamp")).select("account_id")
    among = follows.join(young.withColumnRenamed("account_id", "dst"), "dst", "left_semi").join(young.withColumnRenamed("account_id", "src"), "src", "left_semi")
    mutual = cut_lineage(
        among.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.count(F.lit(1)).alias("n"))
        .where("n = 2").select("src", "dst")
    )
    dense = cut_lineage(A.core_numbers(mutual).where(F.col("core") >= friends).select("id"))
    held = mutual.join(dense.withColumnRenamed("id", "src"), "src", "left_semi").join(dense.withColumnRenamed("id", "dst"), "dst", "left_semi")
    members = cut_lineage(connected_components(held).select(F.col("node").alias("account_id"), F.col("component").alias("ring_id")))

    made = cut_lineage(follows.join(members.withColumnRenamed("account_id", "dst"), "dst"))
    followed = members.select(F.col("account_id").alias("src"), F.col("ring_id").alias("their_ring"))
    at_home = F.coalesce(F.col("ring_id") == F.col("their_ring"), F.lit(False))
    counts = cut_lineage(salted_join(made, followed, ["src"], "left").groupBy(F.col("dst").alias("account_id"), "ring_id").agg(
        F.count_if(at_home).alias("inside"), F.count_if(~at_home).alias("outside")
    ))
    rings = counts.groupBy("ring_id").agg(F.sum(F.col("inside") - F.col("outside")).alias("surplus")).where("surplus > 0")
    return counts.join(rings, "ring_id", "left_semi").select("account_id", "ring_id", "inside", "outside")


#: Tables that name accounts, and the columns that do.
ACCOUNT_COLUMNS = {
    "edges": ["user_id", "follower_id"],
    "follow_events": ["user_id", "follower_id"],
    "profiles": ["account_id"],
    "spam_labels": ["account_id"],
    "signups": ["account_id"],
    "signup_follows": ["user_id", "follower_id"],
}


def account_erasure(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes every table without the rows that name a deactivated account; returns what was removed.

    The accounts are those whose latest profile is deactivated. Each table becomes the next version
    of ``<out>/<table>``, so a job that stopped half-way can run again. Fails if a written table still
    names one of them.
    """
    out = out or work_path(spark, "erasure")
    closed = latest_profiles(read_profiles(spark, folder), ["status"]).where(F.col("status") == "deactivated")
    erased = cut_lineage(closed.select("account_id"))
    report = []
    for name, columns in ACCOUNT_COLUMNS.items():
        table = read_table(spark, folder, name)
        kept = table
        for column in columns:
            kept = kept.join(erased.select(F.col("account_id").alias("_erased")), F.col(column) == F.col("_erased"), "left_anti")
        written = spark.read.parquet(write_version(kept, f"{out}/{name}"))
        named = written.select(F.explode(F.array(*columns)).alias("account_id"))
        if named.join(erased, "account_id", "left_semi").limit(1).count():
            raise RuntimeError(f"{out}/{name} still names an erased account")
        before = table.count()
        report.append((name, before, before - written.count()))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long")


ACCOUNT_ERASURE_SQL = (
    "WITH x AS (SELECT account_id FROM profiles GROUP BY account_id HAVING arg_max(status, crawled_at) = 'deactivated') "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE "
        + " OR ".join(f"coalesce({column} IN (SELECT account_id FROM x), false)" for column in columns) + f") AS rows_removed FROM {name}"
        for name, columns in ACCOUNT_COLUMNS.items()
    )
)
