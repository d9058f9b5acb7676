"""Jobs that hand data over: to programs with small ids, and to the people whom the data describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.operators.edges import as_edges, vertices
from follownet.operators.numbering import numbered
from follownet.operators.skew import salted_join
from follownet.session import cut_lineage, shuffle_partitions, work_path
from follownet.sources import sinks
from follownet.sources.tables import read_edges, read_table

#: Every table with data about accounts, and the columns that name them.
ACCOUNT_COLUMNS = {
    "edges": ("user_id", "follower_id"), "follow_events": ("user_id", "follower_id"), "signup_follows": ("user_id", "follower_id"),
    "profiles": ("account_id",), "spam_labels": ("account_id",), "signups": ("account_id",),
}
OWNER = "exported_account_id"


def renumbered_graph(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbers accounts 1, 2, 3, ... by id and writes every follow with these numbers as a line ``a,b``.

    Programs that hold ids in 32 bits can then read the whole graph from ``out/follows``; the numbering
    in ``out/numbering`` turns their results back into ids.
    """
    out = out or work_path(spark, "renumbered_graph")
    edges = as_edges(read_edges(spark, folder))
    numbers = numbered(vertices(edges), F.asc("id")).select(F.col("id").alias("account_id"), F.col("number").cast("int").alias("number"))
    numbers.write.parquet(f"{out}/numbering")
    numbers = spark.read.parquet(f"{out}/numbering")
    lines = edges
    for end, name in (("src", "a"), ("dst", "b")):
        lines = cut_lineage(salted_join(lines, numbers.select(F.col("account_id").alias(end), F.col("number").alias(name)), [end]))
    sinks.write_pairs(lines, f"{out}/follows", "a", "b")
    return numbers


def _checksum(counts: DataFrame) -> tuple:
    return tuple(counts.agg(F.count(F.lit(1)), F.sum("n_rows"), F.bit_xor(F.xxhash64("account_id", "n_rows"))).first())


def account_data_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes all rows about each account to ``out/<table>``, unchanged, and counts them per account and table.

    A row that names two accounts is written for both. Files cover ranges of accounts and are sorted, so
    :func:`account_data` reads one account's data and skips the rest; an account with very many rows takes
    several files. The job fails if what it wrote differs from what the tables hold.
    """
    out = out or work_path(spark, "account_data_export")
    found = None
    for name, columns in ACCOUNT_COLUMNS.items():
        table = read_table(spark, folder, name)
        named = F.explode(F.array_distinct(F.array_compact(F.array(*columns)))).alias(OWNER)
        rows = table.select(named, *table.columns)
        spread = F.pmod(F.xxhash64(*table.columns), F.lit(shuffle_partitions(spark)))
        rows.repartitionByRange(shuffle_partitions(spark), OWNER, spread).sortWithinPartitions(OWNER).write.parquet(f"{out}/{name}")
        expected, written = (
            df.groupBy(F.col(OWNER).alias("account_id")).agg(F.count(F.lit(1)).alias("n_rows")) for df in (rows, spark.read.parquet(f"{out}/{name}"))
        )
        written = cut_lineage(written)
        if _checksum(expected) != _checksum(written):
            raise ValueError(f"the export of {name} is not complete")
        counts = written.select("account_id", F.lit(name).alias("table_name"), "n_rows")
        found = counts if found is None else found.unionByName(counts)
    return found


def account_data(spark: SparkSession, out: str, account_id: int) -> dict[str, DataFrame]:
    """One account's rows of every table, from what :func:`account_data_export` wrote to ``out``."""
    return {name: spark.read.parquet(f"{out}/{name}").where(F.col(OWNER) == account_id).drop(OWNER) for name in ACCOUNT_COLUMNS}
