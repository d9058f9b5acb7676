"""Near-duplicate documents: SimHash fingerprints compared around the anchors of a covering code.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most ``t`` bits,
one segment differs in at most ``t // 3``. Each segment is placed in the space of 23-bit words,
where the 4096 codewords of the binary Golay code serve as anchors: every word has exactly one
anchor within distance 3 (its home). A fingerprint visits every anchor within ``3 + t // 3`` of a
segment, so it also visits the home of every fingerprint it must be compared with. All links
within ``t`` bits are found, and a random pair meets with a chance of about 1 in 250.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.arrays import Forest, runs
from follownet.operators.components import connected_components
from follownet.session import cut_lineage, shuffle_partitions

SEED = 42
SEGMENTS = ((0, 22), (22, 22), (44, 20))
#: Generator polynomial of the binary Golay code of length 23: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101
COVERING_RADIUS = 3
BLOCK_ROWS = 65_536
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def anchors() -> np.ndarray:
    """The 4096 codewords: all products of the generator with a polynomial of 12 coefficients."""
    factor = np.arange(4096, dtype=np.uint32)
    words = np.zeros(4096, np.uint32)
    for bit in range(12):
        words ^= ((factor >> bit) & 1) * np.uint32(GOLAY << bit)
    return words


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, size: at + size + 1, initial=0))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[size:])), "<u8", len(words) - size + 1
    )
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(seen.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with a signed long column ``fp``; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.withColumn("fp", of(F.col("text").cast("binary")))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` differing in at most ``max_distance`` bits.

    Each anchor returns a star per group instead of all its pairs, which connects the same
    fingerprints. A crowded anchor is compared in blocks of at most ``BLOCK_ROWS`` by
    ``BLOCK_ROWS``, dealt to different tasks.
    """
    spark = fingerprints.sparkSession
    reach = COVERING_RADIUS + max_distance // len(SEGMENTS)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = anchors()
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            for begin in range(0, len(every), 1024):
                fps = every[begin : begin + 1024]
                for number, (low, width) in enumerate(SEGMENTS):
                    part = ((fps >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.uint32)
                    apart = np.bitwise_count(part[:, None] ^ code)
                    row, anchor = np.nonzero(apart <= reach)
                    yield pa.record_batch({
                        "anchor": pa.array(anchor.astype(np.int32) + 4096 * number),
                        "fp": pa.array(fps[row].view(np.int64)),
                        "home": pa.array(apart[row, anchor] <= COVERING_RADIUS),
                    })

    visits = cut_lineage(fingerprints.select("fp").distinct().mapInArrow(visit, "anchor int, fp long, home boolean"))
    # One row per anchor, so never more than 3 * 4096.
    crowd = visits.groupBy("anchor").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"), F.ceil(F.count("*") / BLOCK_ROWS).alias("guests")
    )
    blocks = """concat(
        transform(sequence(0L, greatest(homes, 1L) - 1), h -> struct(h as h, pmod(xxhash64(fp), guests) as g, false as home)),
        if(home, transform(sequence(0L, guests - 1), g -> struct(pmod(xxhash64(fp), homes) as h, g as g, true as home)),
           cast(array() as array<struct<h: bigint, g: bigint, home: boolean>>)))"""
    dealt = (
        visits.join(F.broadcast(crowd), "anchor")
        .select("anchor", "fp", F.explode(F.expr(blocks)).alias("at"))
        .select(F.expr("(anchor * 1048576L + at.h) * 1048576L + at.g").alias("block"), "fp", F.col("at.home").alias("home"))
        .repartition(shuffle_partitions(spark), "block")
        .sortWithinPartitions("block")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            fps, index = np.unique(block["fp"].to_numpy().view(np.uint64), return_inverse=True)
            home = block["home"].to_numpy()
            homes, guests = index[home], index[~home]
            if not len(homes) or len(fps) < 2:
                continue
            groups = Forest(len(fps))
            step = max(1, 4_000_000 // len(guests))
            for begin in range(0, len(homes), step):
                some = homes[begin : begin + step]
                a, b = np.nonzero(np.bitwise_count(fps[some][:, None] ^ fps[guests]) <= max_distance)
                groups.link(some[a], guests[b])
            tied = np.flatnonzero(groups.label != np.arange(len(fps)))
            if len(tied):
                yield pa.record_batch({
                    "a": pa.array(fps[tied].view(np.int64)), "b": pa.array(fps[groups.label[tied]].view(np.int64))
                })

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fp, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_distance``
    bits. Null and empty texts, and texts of white space, share the fingerprint 0 and are linked
    like any other. ``kept`` is true for one document of each component, that with the smallest
    id (null ids last; of equal ids, the smallest text hash); rows that are equal in both stay
    alike. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    marked = cut_lineage(
        with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), shingle_words).select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fp"
        )
    )
    component = connected_components(linked_fingerprints(marked, max_distance)).withColumnRenamed("node", "fp")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    alike = cut_lineage(
        marked.groupBy("fp").agg(F.min(first).alias("first")).join(component, "fp", "left")
        .withColumn("component", F.coalesce("component", "fp"))
    )
    lowest = cut_lineage(alike.groupBy("component").agg(F.min("first").alias("lowest")))  # written, so that Spark can split a giant component
    found = alike.join(lowest, "component").select("fp", "lowest")
    return marked.join(found, "fp").select(
        "doc_id", "text_hash", "fp", F.col("lowest.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("lowest.doc_id")) & (F.col("text_hash") == F.col("lowest.text_hash"))).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one whole row of each component, all columns."""
    chosen = near_duplicates(docs, shingle_words, max_distance).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")
    ).distinct()
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col("doc_id").alias("_id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"))
    same = keyed["_id"].eqNullSafe(chosen["_id"]) & (keyed["_hash"] == chosen["_hash"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")


def document_groups(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group: four-word shingles, four bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, max_distance=4)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "kept"
    )
