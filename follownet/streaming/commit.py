"""Exactly-once, per-micro-batch folder commits for ``foreachBatch`` sinks.

Every attempt to write a micro-batch has its own folder, ``<root>/batch=<id>-<attempt>``, which
counts once Spark's success marker is in it. A batch with a marked attempt is never written again,
and readers take one marked attempt of each batch, so neither a replay nor a stop half-way loses or
repeats rows. Nothing is renamed, which makes this safe on object stores too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Path of the marked attempt of each micro-batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for status in fs.listStatus(path) if fs.exists(path) else ():
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            number, attempt = int(name.split("=")[1].split("-")[0]), f"{root.rstrip('/')}/{name}"
            found[number] = min(attempt, found.get(number, attempt))
    return found


def commit_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as micro-batch ``batch_id`` of ``root`` unless that batch is already committed."""
    if batch_id in _committed(df.sparkSession, root):
        return False
    df.write.parquet(f"{root.rstrip('/')}/{BATCH}={batch_id:012d}-{uuid.uuid4().hex}")
    return True


def read_committed(spark: SparkSession, root: str, schema: str, before: int | None = None, since: int = 0) -> DataFrame:
    """Committed micro-batches of ``root`` with a ``batch`` column: ids from ``since``, below ``before`` if set."""
    committed = [
        path for number, path in sorted(_committed(spark, root).items()) if since <= number and (before is None or number < before)
    ]
    if not committed:
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    df = spark.read.schema(schema).parquet(*committed)
    return df.withColumn(BATCH, F.regexp_extract("_metadata.file_path", f"{BATCH}=([0-9]+)", 1).cast("long"))
