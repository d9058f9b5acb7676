"""Phrases whose words belong together: counted exactly over a whole corpus, language by language.

A phrase can only be frequent if its parts are. So three passes over the text count words, then
pairs of frequent words, then longer phrases that consist of frequent pairs. Each task builds
weighted automata of the phrases it meets and sends them, cut into ranges of beginnings, to the
tasks that add them up. The beginnings with the most text behind them are dealt to several ranges.
The counts of a phrase's parts are then looked up to see how much more often its words stand
together than apart.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.automata import Union, decode, encode
from follownet.session import cut_lineage, shuffle_partitions

BREAK = b"."
#: Lower case; the characters that end a piece become line feeds, tabs become spaces.
_PLAIN = bytes.maketrans(
    string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + b"\n" * 9 + b" "
)
CHUNK = 1 << 22
FILTER_BITS = 26
SEED = 42


def _chunks(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of a few megabytes, cut between pieces."""
    plain = text.translate(_PLAIN)
    start = 0
    while len(plain) - start > CHUNK:
        end = plain.find(b"\n", start + CHUNK)
        if end < 0:
            break
        yield plain[start:end]
        start = end
    yield plain[start:]


def words_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """The words of all texts in order, a few megabytes of one language at a time, pieces parted by ``BREAK``."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def all_held() -> Iterator[tuple[str, pa.DictionaryArray]]:
        for lang, parts in held.items():
            words = b"\n".join(parts).replace(b"\n", b" " + BREAK + b" ").split()
            yield lang, pa.array(words, pa.binary()).dictionary_encode()
        held.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            for part in _chunks(text.as_py()):
                held.setdefault(lang, []).append(part)
                size += len(part)
                if size > CHUNK:
                    yield from all_held()
                    size = 0
    yield from all_held()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in words_by_language(batches):
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        known = words.dictionary.to_pylist()
        if BREAK in known:
            counts[known.index(BREAK)] = 0
        real = np.flatnonzero(counts)
        yield pa.record_batch({
            "lang": pa.array([lang] * (len(real) + 1)),
            "word": pa.concat_arrays([words.dictionary.take(pa.array(real)), pa.nulls(1, pa.binary())]),
            "n": pa.array([*counts[real].tolist(), int(counts.sum())], pa.int64()),
        })


def pair_hash(first, second):
    """Joins two word hashes, of numpy or of columns, so that their order matters."""
    if isinstance(first, Column):
        turned = F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63))
        return first.bitwiseXOR(turned)
    return first ^ ((second << np.uint64(1)) | (second >> np.uint64(63)))


def membership(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``2 ** bits`` places where every key's place is set, 8 MB by default whatever the table's size.

    It never misses a key. The more keys there are, the more others it lets pass; that costs later
    steps some work and changes no result.
    """
    place = F.shiftrightunsigned(key, 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    rows = keys.select(F.shiftright(place, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(1 << (bits - 6), np.int64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64)


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - 6 - (len(bitmap).bit_length() - 1))
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _occurring(hashes: np.ndarray, ids: np.ndarray, joined: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct phrases of each size with their counts; ``joined[i]`` says if words ``i`` and ``i + 1`` may stand in one."""
    at = np.arange(len(ids))
    code = ids.astype(np.int64)
    for size in range(2, max(sizes) + 1):
        longer = np.flatnonzero(at + size - 1 < len(ids))
        longer = longer[joined[at[longer] + size - 2]]
        at = at[longer]
        _, first, code, counts = np.unique(
            code[longer] * len(hashes) + ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True
        )
        if size in sizes:
            paths = np.zeros((len(first), max(sizes)), np.uint64)
            for word in range(size):
                paths[:, word] = hashes[ids[at[first] + word]]
            yield paths, counts


def phrase_counts(
    docs: DataFrame, sizes: tuple[int, ...], may_join: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_count: int, hot: dict[int, int],
) -> DataFrame:
    """``(path, n)``: phrases of the given sizes, as word hashes, that occur ``min_count`` times or more.

    ``may_join`` says, for arrays of neighbouring words, which may stand in one phrase. ``hot`` gives
    the number of ranges for first words that would crowd one.
    """
    depth, ranges = max(sizes), shuffle_partitions(docs.sparkSession)
    hot_words = np.array(sorted(hot), np.uint64)
    hot_ranges = np.array([hot[w] for w in sorted(hot)] + [1], np.uint64)
    half = np.uint64(32)

    def range_of(paths: np.ndarray) -> np.ndarray:
        first = paths[:, 0]
        spot = np.searchsorted(hot_words, first)
        is_hot = np.append(hot_words, 0)[spot] == first
        rest = pair_hash(paths[:, 1], paths[:, 2]) if depth > 2 else paths[:, 1]
        spread = (rest >> half) * np.where(is_hot, hot_ranges[spot], 1) >> half
        return (((first >> half) * np.uint64(ranges) >> half) + spread) % np.uint64(ranges)

    def sent(union: Union) -> Iterator[pa.RecordBatch]:
        paths, weights = union.total()
        target = range_of(paths)
        order = np.argsort(target, kind="stable")
        used, starts = np.unique(target[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(order) else []
        yield pa.record_batch({
            "range": pa.array(used.astype(np.int32)), "automaton": pa.array([encode(paths[p], weights[p]) for p in parts], pa.binary())
        })

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union = Union(depth)
        for lang, words in words_by_language(batches):
            seed = xxhash.xxh64_intdigest(lang.encode(), SEED)
            known = words.dictionary.to_pylist()
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in known), np.uint64, len(known))
            ids = words.indices.to_numpy()
            real = np.array([w != BREAK for w in known], bool)[ids]
            joined = real[1:] & real[:-1]
            joined[joined] = may_join(hashes[ids[:-1][joined]], hashes[ids[1:][joined]])
            for paths, counts in _occurring(hashes, ids, joined, sizes):
                union.add(paths, counts)
            if len(union.total()[0]) > union.slack:
                yield from sent(union)
                union = Union(depth)
        yield from sent(union)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union = Union(depth)
        for batch in batches:
            for automaton in batch.column("automaton"):
                union.add(*decode(automaton.as_py()))
        paths, weights = union.total()
        frequent = weights >= min_count
        paths, weights = paths[frequent], weights[frequent]
        lengths = (paths != 0).sum(axis=1)
        yield pa.record_batch({
            "path": pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(paths[paths != 0].view(np.int64))
            ),
            "n": pa.array(weights.astype(np.int64)),
        })

    automata = docs.mapInArrow(build, "range int, automaton binary")
    return automata.repartitionById(ranges, "range").mapInArrow(add_up, "path array<long>, n long")


def count_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4) -> tuple[DataFrame, DataFrame]:
    """Exact counts of words and phrases that occur ``min_count`` times or more in a language.

    Returns ``words``: ``(lang, word, h, n)``, with one row per language whose word is null and whose
    ``n`` counts all its words; and ``phrases``: ``(path, n)``, where ``path`` lists the ``h`` of the
    words, single words included. Both are written tables.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")
    )
    words = cut_lineage(
        texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .where(F.col("word").isNull() | (F.col("n") >= min_count))
        .select("lang", F.col("word").cast("string").alias("word"), F.xxhash64("lang", "word").alias("h"), "n")
    )
    single = words.where("word is not null")
    crowd = (words.where("word is null").agg(F.sum("n")).first()[0] or 0) / (2 * shuffle_partitions(spark))
    hot = {r.h % 2**64: int(r.n / crowd) + 1 for r in single.where(F.col("n") > crowd).collect()}  # at most twice as many as partitions
    common = spark.sparkContext.broadcast(membership(single, F.col("h")))
    levels = [single.select(F.array("h").alias("path"), "n")]
    pairs = cut_lineage(phrase_counts(
        texts, (2,), lambda a, b: _has(common.value, a) & _has(common.value, b), min_count, hot
    ))
    levels.append(pairs)
    if max_words > 2:
        linked = spark.sparkContext.broadcast(membership(pairs, pair_hash(F.col("path")[0], F.col("path")[1])))
        levels.append(phrase_counts(
            texts, tuple(range(3, max_words + 1)), lambda a, b: _has(linked.value, pair_hash(a, b)), min_count, hot
        ))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return words, cut_lineage(phrases)


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Text is lower-cased (ASCII), cut at ``. , ; : ! ?`` and line ends, and split at spaces and tabs.
    A phrase of two to ``max_words`` words with ``a`` occurrences, cut into a left part with ``l`` and
    a right part with ``r``, scores ``2000000 * a / (l + r)``, rounded down; its weakest cut counts, the
    leftmost of equals. Phrases that mostly occur inside one longer phrase (``absorbed_percent`` of
    ``a`` or more) are left out. Columns: ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the
    language's words. A null text is empty, a null language is ``und``; other columns are ignored, and
    repeated rows count again. No text gives no rows.
    """
    words, phrases = count_phrases(docs, min_count, max_words)
    several = phrases.where(F.size("path") > 1).withColumnRenamed("n", "a")
    size = F.size("path")
    cuts = several.select("path", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "path", "a", "k", F.slice("path", 1, F.col("k")).alias("left"), F.slice("path", F.col("k") + 1, size).alias("right")
    )
    left = phrases.select(F.col("path").alias("left"), F.col("n").alias("l"))
    right = phrases.select(F.col("path").alias("right"), F.col("n").alias("r"))
    ratio = F.call_function("div", F.lit(2000000).cast("decimal(7,0)") * _exact(F.col("a")), _exact(F.col("l")) + _exact(F.col("r")))
    weakest = (
        cuts.join(left, "left").join(right, "right").withColumn("score", ratio)
        .groupBy("path", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = F.expr(
        "flatten(transform(sequence(2, size(path) - 1), m -> transform(sequence(1, size(path) - m + 1), i -> slice(path, i, m))))"
    )
    longer = (
        several.where(size > 2).select(F.explode(inside).alias("path"), F.col("a").alias("longer")).groupBy("path").agg(F.max("longer").alias("longer"))
    )
    own = F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * absorbed_percent)
    kept = weakest.join(longer, "path", "left").where(own)
    spelled = (
        kept.select("path", "a", "cut", F.posexplode("path").alias("pos", "h"))
        .join(words.where("word is not null").select("lang", "word", "h"), "h")
        .groupBy("lang", "path", "a", "cut").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    best = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = (
        spelled.withColumn("part", part).withColumn("best", best).where(F.col("best") <= top)
        .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    )
    totals = words.where("word is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over the whole documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
