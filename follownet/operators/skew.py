"""Skew-safe equi-joins.

A follower graph has hub accounts: one key may hold a large share of all rows. A plain shuffle
join sends every row of a hot key to one task. :func:`salted_join` finds the hot keys first and
splits each over several buckets: rows of the heavy side are spread by a hash of the whole row,
and the light side's rows for that key are copied into every bucket.

Hot keys are those holding more than half the rows of an average shuffle partition, so there are
at most twice as many hot keys as shuffle partitions; that bound is what makes it safe to collect
and broadcast them. Salts come from a hash of row values, never from a random number, so a task retried after
an executor loss recomputes the same buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from follownet.session import shuffle_partitions

SALT = "_salt"
BUCKETS = "_buckets"


def hot_keys(heavy: DataFrame, on: list[str], partitions: int | None = None) -> DataFrame | None:
    """Keys of ``heavy`` holding more than half an average partition, with their bucket count.

    Returns a small DataFrame ``(*on, _buckets)`` (at most ``2 * partitions`` rows), or None when no
    key is hot. Runs two small actions: a count, and one over the partial-aggregated key counts.
    """
    spark = heavy.sparkSession
    partitions = partitions or shuffle_partitions(spark)
    counts = heavy.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    per_partition = max(1, heavy.count() // partitions)
    threshold = max(1, per_partition // 2)
    top = (
        counts.where(F.col("_n") > threshold)
        .orderBy(F.desc("_n"))
        .limit(2 * partitions)
        .collect()
    )
    if not top:
        return None
    fields = [heavy.schema[k] for k in on]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField(BUCKETS, T.IntegerType(), False)]
    )
    rows = [
        tuple(r[k] for k in on) + (min(partitions, max(2, math.ceil(r["_n"] / threshold))),)
        for r in top
    ]
    return spark.createDataFrame(rows, schema)


def salted_join(
    heavy: DataFrame,
    light: DataFrame,
    on: list[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    detect: bool = True,
) -> DataFrame:
    """``heavy.join(light, on, how)`` with hot keys of ``heavy`` split over several tasks.

    ``how`` may be ``inner``, ``left`` or ``left_semi`` / ``left_anti`` (heavy on the left).
    Keys must not be null on both sides at once for a match, as with any equi-join.
    """
    if hot is None and detect:
        hot = hot_keys(heavy, on)
    if hot is None:
        return heavy.join(light, on, how)
    hot_b = F.broadcast(hot)
    heavy_cols = heavy.columns
    salted_heavy = heavy.join(hot_b, on, "left").withColumn(
        SALT,
        F.when(F.col(BUCKETS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in heavy_cols]), F.col(BUCKETS)).cast("int")
        ),
    ).drop(BUCKETS)
    salted_light = light.join(hot_b, on, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1))
    ).drop(BUCKETS)
    return salted_heavy.join(salted_light, on + [SALT], how).drop(SALT)


class PlacedRows:
    """The heavy side of a join that runs again and again, salted and dealt out by its key once.

    Every :meth:`join` then moves only the other side.
    """

    def __init__(self, heavy: DataFrame, key: str):
        self.key = key
        hot = hot_keys(heavy, [key])
        self.hot = hot if hot is not None else heavy.select(key).limit(0).withColumn(BUCKETS, F.lit(1))
        salt = F.coalesce(F.pmod(F.xxhash64(*heavy.columns), F.col(BUCKETS)).cast("int"), F.lit(0))
        self.rows = (
            heavy.join(F.broadcast(self.hot), key, "left").withColumn(SALT, salt).drop(BUCKETS)
            .repartition(shuffle_partitions(heavy.sparkSession), key, SALT).persist()
        )

    def join(self, light: DataFrame) -> DataFrame:
        """Inner join with ``light`` on the key."""
        spread = light.join(F.broadcast(self.hot), self.key, "left").withColumn(
            SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(BUCKETS), F.lit(1)) - 1))
        ).drop(BUCKETS)
        return self.rows.join(spread, [self.key, SALT]).drop(SALT)

    def release(self) -> None:
        self.rows.unpersist()
