"""File sinks for results, and readers that load them back.

Writers never overwrite: a target folder must not exist yet, so a rerun cannot delete earlier output.
Jobs that need repeatable upserts use :mod:`follownet.sources.versioned` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def write_delimited(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", sort_keys: bool = True
) -> None:
    """Part files of ``key<sep>value`` lines, each file in ascending byte order of the key.

    Spark compares strings by their UTF-8 bytes, so ``'10'`` sorts before ``'2'`` as in a
    text-keyed reducer. Sorting is per part file: no global sort, no extra shuffle.
    """
    out = df.select(_text(key).alias("_k"), _text(value).alias("_v"))
    if sort_keys:
        out = out.sortWithinPartitions("_k")
    out.select(F.concat(F.col("_k"), F.lit(sep), F.col("_v")).alias("value")).write.option(
        "lineSep", "\n"
    ).text(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``key<sep>value`` lines back as ``(key string, value bigint)``; splits at the last sep."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = f"(?s)^(.*){sep}(-?[0-9]+)\\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("value"),
    )


def write_tuple_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Part files of ``(key,value)`` lines."""
    df.select(
        F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")")).alias("value")
    ).write.option("lineSep", "\n").text(path)


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key,value)`` lines back; the key is everything before the last comma."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = "(?s)^\\((.*),(-?[0-9]+)\\)\\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("key"),
        F.regexp_extract("value", pattern, 2).cast("long").alias("value"),
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Exactly one headerless CSV part file.

    ``repartition(1)`` adds a shuffle into one writer task, so the upstream plan keeps its full
    parallelism (``coalesce(1)`` would pull the whole upstream stage into one task).
    """
    df.repartition(1).write.option("header", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", "false").csv(path)


def write_labelled(df: DataFrame, column: str, label: str, path: str) -> None:
    """One text line ``<label><value>`` from a one-row result, e.g. ``Cardinality= 42``."""
    df.select(F.concat(F.lit(label), _text(column)).alias("value")).repartition(1).write.option(
        "lineSep", "\n"
    ).text(path)


def read_labelled(spark: SparkSession, path: str, label: str, column: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.substring(F.col("value"), len(label) + 1, 1 << 30).cast("long").alias(column)
    )


def write_pairs(df: DataFrame, path: str, first: str = "a", second: str = "c") -> None:
    """Stage ``first,second`` lines for a later job (part files, no header)."""
    df.select(first, second).write.option("header", "false").csv(path)


def read_pairs(spark: SparkSession, path: str, first: str = "a", second: str = "c") -> DataFrame:
    return read_csv(spark, path, f"{first} long, {second} long")
