"""Packing documents into as few training sequences as possible.

Texts are encoded and cut into pieces of at most one sequence. A grouping genetic algorithm then
packs the histogram of piece lengths: islands evolve in parallel as Spark tasks, and between epochs
each passes its best packing to the next island. The winner says how many sequences hold which
combination of lengths; every piece finds its place in it by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.genetic import Packing, evolve, fitness
from follownet.llm.tokens import token_ids, tokenizer_dir
from follownet.session import cut_lineage

END = 0
PIECE = "array<struct<piece: int, start: long, length: long, ids_crc32: long{ids}>>"


def cut_pieces(docs: DataFrame, sequence_length: int, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``, and ``ids`` if asked for, of every text.

    A document's ids are followed by the id 0, so a null or empty text is one piece of length 1.
    Only documents longer than a sequence are cut; every piece but the first is then full.
    """
    folder = tokenizer_dir(tokenizers)

    def pieces(text: str | None) -> list[dict]:
        ids = np.append(token_ids(folder, text), END).astype("<u4")
        first = len(ids) % sequence_length or sequence_length
        bounds = [0, *range(first, len(ids) + 1, sequence_length)]
        return [
            {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())} | ({"ids": ids[a:b]} if with_ids else {})
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]

    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kind = pa.list_(pa.struct(fields + ([("ids", pa.list_(pa.int32()))] if with_ids else [])))

    @F.arrow_udf(PIECE.format(ids=", ids: array<int>" if with_ids else ""))
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([pieces(text.as_py()) for text in texts], kind)

    return docs.select("doc_id", F.explode(of("text")).alias("cut")).select("doc_id", "cut.*")


def pack_lengths(
    spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 6, epochs: int = 3, generations: int = 12, population: int = 6
) -> Packing:
    """The best packing that the islands find for ``counts`` documents of each length."""
    if not counts:
        return {}
    bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    elites: dict[int, Packing] = {}
    for epoch in range(epochs):
        arriving = {i: [elites[i], elites[(i - 1) % islands]] if elites else [] for i in range(islands)}

        def island(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for number in frame["id"].tolist():
                    best = evolve(arriving[number], counts, capacity, generations, population, seed=1000 * epoch + number)
                    yield pd.DataFrame({"island": number, "lengths": [list(g) for g in best], "times": list(best.values())})

        found: dict[int, Packing] = {i: {} for i in range(islands)}
        for row in spark.range(islands, numPartitions=islands).mapInPandas(island, "island int, lengths array<int>, times long").collect():
            found[row.island][tuple(row.lengths)] = row.times
        elites = found
        if min(fitness(p, capacity) for p in elites.values())[0] <= bound:
            break
    return min(elites.values(), key=lambda p: fitness(p, capacity))


def _places(packing: Packing) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by length, then rank: which sequence, and where in it, a run of equal pieces begins."""
    rows, sequence = [], 0
    for group, times in packing.items():
        offset = 0
        for length in group:
            rows.append((length, times, sequence, offset))
            offset += length
        sequence += times
    length, times, sequence_id, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    before = np.cumsum(times) - times
    first = before - before[np.searchsorted(length, length)]
    return length, first, sequence_id, offset


def pack_documents(
    docs: DataFrame, sequence_length: int = 2048, tokenizers: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Every piece of ``docs(doc_id, text)`` with its place: ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps. Repeated rows are packed each on its own, null
    ids stay null, other columns are ignored, and an empty table gives no pieces.
    """
    spark = docs.sparkSession
    # The task number is stored with the pieces, so ranks below stay the same if a task runs again.
    pieces = cut_lineage(cut_pieces(docs, sequence_length, tokenizers, with_ids).withColumn("_task", F.spark_partition_id()))
    counts = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    histogram = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("_n")).collect()}  # a row for each length at most
    packing = pack_lengths(spark, histogram, sequence_length)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths, firsts, sequences, offsets = _places(packing)
        keys = lengths << 48 | firsts
        for length, rank in batches:
            rank = rank.to_numpy()
            at = np.searchsorted(keys, length.to_numpy() << 48 | rank, side="right") - 1
            yield pa.StructArray.from_arrays([pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    in_task = Window.partitionBy("_task", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("_nth", F.row_number().over(in_task) - 1).join(first, ["_task", "length"])
    placed = ranked.withColumn("_at", place("length", F.col("_first") + F.col("_nth")))
    return placed.select(*(c for c in pieces.columns if c != "_task"), "_at.sequence_id", "_at.offset")


def packed_pieces(spark, folder: str) -> DataFrame:
    """Where every piece of the documents goes in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 2048)
