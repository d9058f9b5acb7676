"""Streaming jobs on follow events.

* :func:`ingest` -- clean events appended once per ``event_id``, rejected rows quarantined.
* :func:`hourly_counts` -- follows and unfollows per event-time hour, updated by late events.
* :func:`daily_follow_counts` -- follow events per account and UTC day (trending input).
* :func:`pair_states` -- latest event per account pair, driving follower counts and the follow table.

Counting jobs deduplicate with the state store (``dropDuplicates`` on ``event_id``) and aggregate
in update mode, so every micro-batch emits only the keys it changed. No watermark is set: the
rule is that events count however late they arrive, so the state keeps every key; the
RocksDB state store provider keeps such state on local disk with checkpointed changelogs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.operators import events as E
from follownet.streaming.commit import commit_once, read_committed

EVENT_SCHEMA = (
    "event_id long, user_id long, follower_id long, action string, "
    "event_time timestamp, ingest_time timestamp, client string"
)
CLEAN_SCHEMA = (
    "event_id long, user_id long, follower_id long, action string, event_time timestamp, ingest_time timestamp"
)
QUARANTINE_SCHEMA = CLEAN_SCHEMA + ", reason string"


#: Where running state lives: on the executors' disks, with changes saved to the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """Stream the Parquet files that the path or glob ``source`` names, in arrival order."""
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def valid_events(stream: DataFrame) -> DataFrame:
    """Rows with a follower and a known action, action normalised; copies not yet removed."""
    return E.normalise(stream).where(F.col("reason").isNull()).select(*E.EVENT_COLUMNS)


def run_to_end(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop; resumable from ``checkpoint``."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, stream_factory: Callable[[], DataFrame], out: str, checkpoint: str) -> None:
    """Append each clean event once (its first arrival) to ``out/clean``; rejects go to ``out/quarantine``.

    Two streaming queries over the same source run one after the other:

    * unusable rows (no follower, unknown action) are appended to ``out/quarantine/invalid``;
    * valid rows are aggregated per ``event_id`` in the state store: the earliest copy
      (``min_by`` on ``ingest_time``), the number of copies, and the first and latest micro-batch
      the id was seen in (the batch timestamp). In update mode a micro-batch emits the ids it
      touched; those first seen in this batch go to ``out/clean``, and ids seen again (or seen
      several times at once) are recorded in ``out/quarantine/duplicates`` with their copy count.

    Copies may land in any order. When one that arrived earlier lands after another, it goes to
    ``out/clean`` too, and :func:`ingested` reads the earliest of each id, so the table holds the
    same rows however the stream was cut. The state store answers "seen before?" per key, so no
    micro-batch rereads the clean table.
    """
    invalid_root = f"{out}/quarantine/invalid"
    dup_root = f"{out}/quarantine/duplicates"
    clean_root = f"{out}/clean"

    def handle_invalid(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.select(*E.EVENT_COLUMNS[:3], F.col("raw_action").alias("action"), *E.EVENT_COLUMNS[4:], "reason")
        commit_once(rejected, invalid_root, batch_id)

    rejected = E.normalise(stream_factory()).where(F.col("reason").isNotNull())
    run_to_end(rejected, f"{checkpoint}/invalid", handle_invalid)

    valid = valid_events(stream_factory()).withColumn("_seen_at", F.current_timestamp())
    per_event = valid.groupBy("event_id").agg(
        F.min_by(F.struct(*E.EVENT_COLUMNS), F.col("ingest_time")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("_seen_at").alias("first_seen"),
        F.max("_seen_at").alias("last_seen"),
        F.min(F.struct("ingest_time", "_seen_at"))["_seen_at"].alias("earliest_seen"),
    )

    def handle_events(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("earliest_seen") == F.col("last_seen"))
        commit_once(fresh.select(*[F.col(f"first.{c}").alias(c) for c in E.EVENT_COLUMNS]), clean_root, batch_id)
        repeated = batch.where((F.col("first_seen") != F.col("last_seen")) | (F.col("copies") > 1))
        commit_once(
            repeated.select(*[F.col(f"first.{c}").alias(c) for c in E.EVENT_COLUMNS], F.lit("duplicate").alias("reason"), "copies"),
            dup_root, batch_id,
        )

    run_to_end(per_event, f"{checkpoint}/events", handle_events, mode="update")


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """The clean event table that :func:`ingest` keeps in ``out``: one row per ``event_id``, its first arrival."""
    return E.first_arrivals(read_committed(spark, f"{out}/clean", CLEAN_SCHEMA))


def _update_sink(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_once(batch, root, batch_id)

    return handle


def hourly_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Per event-time UTC hour: follows and unfollows; each micro-batch commits the hours it changed."""
    events = valid_events(stream).dropDuplicates(["event_id"])
    hours = events.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count_if(F.col("action") == "follow").alias("follows"),
        F.count_if(F.col("action") == "unfollow").alias("unfollows"),
    )
    run_to_end(hours, checkpoint, _update_sink(spark, out), mode="update")


def daily_follow_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Follow events per account and UTC day (days since the epoch, independent of the session zone)."""
    events = valid_events(stream).dropDuplicates(["event_id"]).where(F.col("action") == "follow")
    day = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    counts = events.groupBy(day.alias("day_number"), "user_id").agg(F.count(F.lit(1)).alias("follows"))
    run_to_end(counts, checkpoint, _update_sink(spark, out), mode="update")


def pair_states(
    spark: SparkSession, stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Latest event per ``(user_id, follower_id)`` by ``(event_time, event_id)``, kept in state.

    Copies of an event need no removal here: they carry the same ``(event_time, event_id)``, so the
    maximum is unchanged. Each micro-batch hands the pairs it touched, with their overall latest
    event, to ``on_batch``; an event older than the pair's state never changes it.
    """
    events = valid_events(stream)
    latest = events.groupBy("user_id", "follower_id").agg(
        F.max(F.struct("event_time", "event_id", "action")).alias("last")
    ).select("user_id", "follower_id", F.col("last.event_time").alias("event_time"),
             F.col("last.event_id").alias("event_id"), F.col("last.action").alias("action"))
    run_to_end(latest, checkpoint, on_batch, mode="update")
