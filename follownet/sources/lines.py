"""Raw edge dumps: scanning text lines and turning them into typed rows.

A dump line is meant to read ``user_id,follower_id``. Real dumps carry junk, so every parser here is
total: a line that does not parse yields no row (or a null), never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.functions.ids import TOKEN_SEPARATORS, parse_id, strict_long, trim_ascii


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Splittable scan of a text file or folder, one ``value`` row per ``\\n``-terminated line.

    Carriage returns stay part of the line, so keys keep the bytes they were written with.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_edges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``src,dst`` CSV; rows lacking two integer ids are dropped."""
    raw = spark.read.schema("src string, dst string").option("mode", "PERMISSIVE").csv(path)
    return (
        raw.select(parse_id("src").alias("src"), parse_id("dst").alias("dst"))
        .dropna(subset=["src", "dst"])
    )


def parse_edge_lines(lines: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Lines -> ``(user_id, follower_id)``.

    Fields are split at commas; fields 1 and 2 must each be an integer after trimming ASCII white
    space, later fields are ignored. Lines failing that are dropped, or end the job if ``strict``.
    """
    if strict:
        refused = F.raise_error(F.concat(F.lit("not a follow: "), F.substring(value, 1, 200))).cast("string")
        lines = lines.select(F.when(line_reason(value).isNull(), F.col(value)).otherwise(refused).alias(value))
    fields = F.split(F.col(value), ",", -1)
    parsed = lines.select(
        parse_id(F.get(fields, 0)).alias("user_id"),
        parse_id(F.get(fields, 1)).alias("follower_id"),
    )
    return parsed.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())


def line_reason(value: str = "value"):
    """Why a line cannot be parsed: ``blank``, ``missing_field``, ``bad_id``; null for a good line."""
    v = F.col(value)
    fields = F.split(v, ",", -1)
    good = parse_id(F.get(fields, 0)).isNotNull() & parse_id(F.get(fields, 1)).isNotNull()
    return (
        F.when(good, F.lit(None).cast("string"))
        .when(trim_ascii(v) == "", F.lit("blank"))
        .when(~v.contains(","), F.lit("missing_field"))
        .otherwise(F.lit("bad_id"))
    )


def whitespace_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One ``token`` row per run of non-separator characters (space, tab, CR, LF, FF separate)."""
    return (
        lines.select(F.explode(F.split(F.col(value), TOKEN_SEPARATORS, -1)).alias("token"))
        .where(F.col("token") != "")
    )


def token_keys(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each whitespace token's text before its first comma, exactly as written: ``key``."""
    return whitespace_tokens(lines, value).select(
        F.substring_index("token", ",", 1).alias("key")
    )


def tokenize_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Integer ids from the token keys; keys that are not integer literals are dropped."""
    ids = token_keys(lines, value).select(strict_long("key").alias("user_id"))
    return ids.where(F.col("user_id").isNotNull())


def line_keys(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each whole line's text before its first comma (the whole line if none): ``key``."""
    return lines.select(F.substring_index(F.col(value), ",", 1).alias("key"))
