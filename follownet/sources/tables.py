"""Reading the Parquet tables of a data folder.

Each table lives at ``<folder>/<name>.parquet``. Readers return lazy DataFrames; column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.sources.lines import read_lines


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The typed follow snapshot: ``user_id`` (followed) and ``follower_id`` (following)."""
    return read_table(spark, folder, "edges").select("user_id", "follower_id")


def read_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dump as one ``value`` string per line: the table ``edge_lines``, or else the text files in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, "edge_lines"))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return read_table(spark, folder, "edge_lines").select("value")
    return read_lines(spark, folder)


def read_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follow_events")


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profiles")


def read_spam_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spam_labels")
