"""Versioned Parquet tables for repeatable upserts.

A table folder holds a sub-folder for every attempt to write a version, ``v=00000001-<attempt>``.
The version is complete once one of them has Spark's ``_SUCCESS`` marker. Writers never delete or
rewrite anything, so a job stopped half-way leaves at most an attempt that readers skip, and
running it again writes the version in a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Path of each complete version."""
    fs, root, jvm = _fs(spark, table)
    found: dict[int, str] = {}
    for status in fs.listStatus(root) if fs.exists(root) else ():
        name = status.getPath().getName()
        number = name.removeprefix(PREFIX).split("-")[0]
        if name.startswith(PREFIX) and number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            path = f"{table.rstrip('/')}/{name}"
            found[int(number)] = min(path, found.get(int(number), path))
    return found


def latest_version_number(spark: SparkSession, table: str, at_most: int | None = None) -> int:
    versions = [number for number in _versions(spark, table) if at_most is None or number <= at_most]
    if not versions:
        raise FileNotFoundError(f"{table} has no complete version")
    return max(versions)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    versions = _versions(spark, table)
    return versions[max(versions)] if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    path = latest_version_path(spark, table)
    return spark.read.parquet(path) if path else None


def _write(df: DataFrame, table: str, number: int) -> str:
    path = f"{table.rstrip('/')}/{PREFIX}{number:08d}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return that version's path."""
    return _write(df, table, max(_versions(df.sparkSession, table), default=0) + 1)


def read_at_most(spark: SparkSession, table: str, number: int) -> DataFrame | None:
    """The latest complete version numbered at most ``number``."""
    versions = {v: path for v, path in _versions(spark, table).items() if v <= number}
    return spark.read.parquet(versions[max(versions)]) if versions else None


def write_version_at(df: DataFrame, table: str, number: int) -> bool:
    """Write ``df`` as version ``number`` unless that version is already complete.

    Used where a version is tied to an external sequence number (a micro-batch id), so a replay
    of the same step finds its version done and writes nothing.
    """
    if number in _versions(df.sparkSession, table):
        return False
    _write(df, table, number)
    return True
