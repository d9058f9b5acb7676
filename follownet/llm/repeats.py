"""Long repeats: every string of 100 bytes that occurs earlier in the corpus is cut from the later place.

Sorting all suffixes of a large corpus is out of reach, but equal strings can be brought together
without it. Each 100-byte window is represented by one of its 32-byte substrings, its anchor: the
one with the smallest hash, the leftmost of equals. Equal windows have equal anchors at equal
offsets, and neighbouring windows mostly share theirs, so a text has about one anchor in 35 bytes.

1. Anchors are shuffled by hash; those that occur once take all their windows out of the search.
2. For the others the bytes around the anchor travel to a common task, where every window is
   compared by hash and all but the earliest of equal ones are marked.
3. The marked stretches go back to their documents and are cut.

Windows are compared by 64-bit hashes together with their anchor's. Equal texts are searched once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.arrays import runs
from follownet.llm.words import run_hashes
from follownet.session import cut_lineage, shuffle_partitions

ANCHOR = 32
#: Windows are compared for this many anchors at a time.
CHUNK_ROWS = 20_000
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of windows with one anchor: its hash and place, and the first and last window's start."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = run_hashes(data, np.arange(len(data) - ANCHOR + 1), ANCHOR)
    parts = []
    span, step = length - ANCHOR + 1, 1 << 23
    for begin in range(0, len(data) - length + 1, step):
        some = hashes[begin : begin + step + span - 1]
        least = some & ~_PLACE | np.arange(len(some), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[: width - span], least[span - width :])
        place = (least & _PLACE).astype(np.int64) + begin
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.concatenate([first[1:], [len(place)]]) - 1
        parts.append((hashes[place[first]].view(np.int64), place[first], first + begin, last + begin))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows, in order of the first column, then the next ones."""
    order = np.lexsort(columns[::-1])
    columns = tuple(column[order] for column in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return tuple(column[new] for column in columns)


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, text_hash, at)`` of all anchors that occur at two places of different texts or of one.

    An anchor that repeats within a batch of documents is settled there. One of its places still
    meets those of other batches; the rest are dealt out by text, so a frequent anchor fills no task.
    """

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*anchors(np.frombuffer(text.as_buffer(), np.uint8), length), number)
                for number, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")) if len(text.as_buffer()) >= length
            ]
            if rows:
                anchor, place, first, last = (np.concatenate(column) for column in list(zip(*rows))[:4])
                text = np.repeat(np.array([row[4] for row in rows], np.int64), [len(row[0]) for row in rows])
                anchor, text, at = _distinct(anchor, text, place << 14 | (place - first) << 7 | (last - place + length - ANCHOR))
                again = np.concatenate([[False], anchor[1:] == anchor[:-1]])
                known = again | np.concatenate([again[1:], [False]])
                yield pa.record_batch({"key": np.where(again, text, anchor), "anchor": anchor, "text_hash": text, "at": at, "known": known})

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(held)
            anchor, text, at, known = _distinct(*(table[c].to_numpy() for c in ("anchor", "text_hash", "at", "known")))
            same = anchor[1:] == anchor[:-1]
            same &= (text[1:] != text[:-1]) | (at[1:] != at[:-1])
            many = known | np.concatenate([same, [False]]) | np.concatenate([[False], same])
            yield pa.record_batch({"anchor": anchor[many], "text_hash": text[many], "at": at[many]})

    return (
        docs.select("text_hash", F.col("text").cast("binary").alias("text"))
        .mapInArrow(found, "key long, anchor long, text_hash long, at long, known boolean")
        .repartition(shuffle_partitions(docs.sparkSession), "key")
        .mapInArrow(repeated, "anchor long, text_hash long, at long")
    )


def _surroundings(length: int):
    """The bytes around each repeated anchor, or only the stretch if this batch has the same bytes earlier.

    Such a stretch needs no further comparison. It is dealt out by text and has null for ``around``
    and its length for ``shift``.
    """

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column("doc").to_numpy(), batch.column("text_hash").to_numpy()
            seen, rows, before = set(), [], None
            for i in np.lexsort((texts, docs)).tolist():
                doc, number = int(docs[i]), int(texts[i])
                if (doc, number) == before:  # a repeated row is the same document
                    continue
                before = doc, number
                data, listed = batch.column("text")[i].as_py(), batch.column("anchors")[i].values
                at, anchor = _distinct(listed.field("at").to_numpy(), listed.field("anchor").to_numpy())
                place = at >> 14
                begin, end, known = place - (at >> 7 & 127), place + (at & 127) + ANCHOR, None
                for name, a, b, shift in zip(anchor.tolist(), begin.tolist(), end.tolist(), (place - begin).tolist()):
                    key = name, shift, data[a:b]
                    if key not in seen:
                        seen.add(key)
                        rows.append((name, name, doc, number, a, shift, key[2]))
                    elif known and a <= known[1]:
                        known[1] = b
                    else:
                        if known:
                            rows.append((number, number, doc, number, known[0], known[1] - known[0], None))
                        known = [a, b]
                if known:
                    rows.append((number, number, doc, number, known[0], known[1] - known[0], None))
            if rows:
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "anchor", "doc", "text_hash", "start", "shift", "around"])

    return cut_out


def _repeated_stretches(length: int):
    """Marks, in rows sorted by their key, the windows that an earlier row holds too."""

    def mark(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        settled = rows.filter(pc.is_null(rows["around"]))
        yield pa.record_batch({
            "text_hash": settled["text_hash"].to_numpy(), "begin": settled["start"].to_numpy(), "end": pc.add(settled["start"], settled["shift"]).to_numpy()
        })
        rows = rows.filter(pc.is_valid(rows["around"]))
        if rows.num_rows:
            yield compared(rows)

    def compared(rows: pa.Table) -> pa.RecordBatch:
        doc, text, start, anchor, shift = (rows[c].to_numpy() for c in ("doc", "text_hash", "start", "anchor", "shift"))
        order = np.lexsort((start, text, doc))
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(c[order]) != 0 for c in (start, text, doc)], axis=0)  # a repeated row is the same document
        order = order[new]
        around = rows["around"].combine_chunks().take(pa.array(order))
        ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
        data = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends -= ends[0]
        windows = np.diff(ends) - length + 1
        row = np.repeat(np.arange(len(order)), windows)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        value = run_hashes(data, ends[:-1][row] + nth, length)
        offset = (shift[order][row] - nth).astype(np.uint64)
        value ^= anchor[order][row].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + offset * np.uint64(0xD6E8FEB86659FD93)
        _, earliest = np.unique(value, return_index=True)
        again = np.ones(len(row) + 2, bool)
        again[1 + earliest] = False
        again[[0, -1]] = False
        fresh = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
        begin = np.flatnonzero(again[1:-1] & (~again[:-2] | fresh))
        end = np.flatnonzero(again[1:-1] & (~again[2:] | np.concatenate([fresh[1:], [True]])))
        at = order[row[begin]]
        return pa.record_batch({
            "text_hash": pa.array(text[at]), "begin": pa.array(start[at] + nth[begin]), "end": pa.array(start[at] + nth[end] + length)
        })

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for group in runs(batches, "key"):
            held.append(group)
            count += group.num_rows
            if count >= CHUNK_ROWS:
                yield from mark(pa.concat_tables(held))
                held, count = [], 0
        if held:
            yield from mark(pa.concat_tables(held))

    return stretches


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, cuts, kept)`` for every row of ``docs(doc_id, text)``.

    ``cuts`` lists the maximal stretches ``(begin, end)`` of UTF-8 bytes covered by a string of
    ``length`` bytes that also starts earlier: in a document of smaller ``doc_id``, or further up in
    the same one. ``kept`` is what remains. Strings are judged on the texts as they came in.

    A null text is empty, null ids come last, and of different texts with one id the smaller hash
    comes first. Rows equal in id and text are one document and share its result.
    """
    if not ANCHOR <= length < ANCHOR + 128:
        raise ValueError(f"length must be from {ANCHOR} to {ANCHOR + 127}, not {length}")
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    firsts = cut_lineage(keyed.groupBy("text_hash").agg(F.min("doc").alias("doc")))
    wanted = cut_lineage(_repeated_anchors(keyed, length)).groupBy("text_hash").agg(F.collect_list(F.struct("anchor", "at")).alias("anchors")).join(firsts, "text_hash")

    around = (
        keyed.select("doc", "text_hash", F.col("text").cast("binary").alias("text")).join(wanted, ["text_hash", "doc"])
        .select("doc", "text_hash", "text", "anchors")
        .mapInArrow(_surroundings(length), "key long, anchor long, doc long, text_hash long, start long, shift long, around binary")
        .repartition(shuffle_partitions(spark), "key").sortWithinPartitions("key")
    )
    stretches = around.mapInArrow(_repeated_stretches(length), "text_hash long, begin long, end long")
    found = cut_lineage(
        firsts.join(stretches.groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("stretches")), "text_hash", "left")
        .withColumnRenamed("doc", "first_doc")
    )

    @F.arrow_udf("struct<n_bytes: long, cuts: array<struct<begin: long, end: long>>, kept: binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = []
            for text, copied, marked in zip(*columns):
                data, cuts = text.as_py(), []
                whole = [{"begin": 0, "end": len(data)}] if len(data) >= length else []
                for stretch in whole if copied.as_py() else marked.as_py() or []:
                    if cuts and stretch["begin"] <= cuts[-1]["end"]:
                        cuts[-1]["end"] = max(cuts[-1]["end"], stretch["end"])
                    else:
                        cuts.append(dict(stretch))
                bounds = [0, *(x for c in cuts for x in (c["begin"], c["end"])), len(data)]
                rows.append({"n_bytes": len(data), "cuts": cuts, "kept": b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))})
            yield pa.array(rows, pa.struct([
                ("n_bytes", pa.int64()), ("cuts", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())
            ]))

    return keyed.join(found, "text_hash").select("doc_id", cut(F.col("text").cast("binary"), F.col("doc") > F.col("first_doc"), "stretches").alias("r")).select("doc_id", "r.*")


def repeat_report(spark, folder: str) -> DataFrame:
    """What every document loses to strings of 100 bytes that an earlier place already has."""
    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 100)
    return found.select(
        "doc_id", "n_bytes", F.aggregate("cuts", F.lit(0).cast("long"), lambda n, c: n + c["end"] - c["begin"]).alias("n_removed"),
        F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
