"""Benchmark decontamination: documents that hold the text of an evaluation item.

For an item of ``n`` shingles, every window of ``n`` consecutive shingles of a document is a
candidate copy; a document of fewer shingles is one as a whole, so that a copy which lacks some
words is found too. A window whose similarity reaches ``0.8`` must draw at least 80% of its shingles
from the benchmark, so windows below that share are passed over without loss. The others get a
SimHash fingerprint, which is looked up in a multi-index over four blocks of 16 bits: two
fingerprints within the radius agree in one block up to a quarter of it, and every such block
value is in the index. Each item found that way is confirmed by the exact weighted similarity of
the two shingle multisets: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.samples import packed, unpacked
from follownet.llm.words import Words

#: Bits by which the fingerprints of two texts of similarity 0.8 differ: about 10 on average.
RADIUS = 16
BLOCKS, BLOCK_BITS = 4, 16
MATCHES = "array<struct<item: long, similarity: double, first_word: int, words: int>>"


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` hashes that begin at ``starts``."""
    begin = int(starts[0])
    bits = np.unpackbits(hashes[begin : int(starts[-1]) + size].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    upto = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    seen = upto[starts - begin + size] - upto[starts - begin]
    return np.packbits(2 * seen > size, axis=1, bitorder="little").view("<u8").ravel()


class ItemIndex:
    """Benchmark items by shingle size and length, searchable by fingerprint."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, radius: int = RADIUS):
        self.radius = radius
        self.items: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.sizes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        prints, known = [], defaultdict(list)
        for number, text in items:
            words = Words(text)
            if not len(words):
                continue
            size = min(shingle_words, len(words))
            shingles = words.shingles(size)
            self.sizes[size][len(shingles)].add(len(self.items))
            self.items.append((number, *np.unique(shingles, return_counts=True)))
            prints.append(_fingerprints(shingles, np.zeros(1, np.int64), len(shingles))[0])
            known[size, 0].append(shingles)
            known[size, len(shingles)].append(shingles)
        #: Shingles of all items of a shingle size (length 0), and of those of one length.
        self.known = {key: np.unique(np.concatenate(parts)) for key, parts in known.items()}
        self.prints = np.array(prints, np.uint64)
        self.maybe = {}
        for size in self.sizes:
            self.maybe[size] = np.zeros(1 << 20, bool)
            self.maybe[size][(self.known[size, 0] >> np.uint64(44)).astype(np.int64)] = True
        flips = np.array(
            [reduce(lambda x, b: x | 1 << b, bits, 0) for k in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), k)],
            np.int64,
        )
        # One sorted list for each block: the item's length above the block's value.
        lengths = np.array([int(counts.sum()) for _, _, counts in self.items], np.int64)
        self.blocks = []
        for block in range(BLOCKS):
            keys = (lengths[:, None] << BLOCK_BITS | (self._block(self.prints, block)[:, None] ^ flips)).ravel()
            order = np.argsort(keys, kind="stable")
            self.blocks.append((keys[order], order // len(flips)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(BLOCK_BITS * block)) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, prints: np.ndarray, length: int) -> set[tuple[int, int]]:
        """``(window, item)`` where an item of this length differs from the window in at most ``radius`` bits."""
        found = set()
        for block, (keys, items) in enumerate(self.blocks):
            wanted = length << BLOCK_BITS | self._block(prints, block)
            begin, end = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            window = np.repeat(np.arange(len(prints)), end - begin)
            if len(window):
                item = items[np.arange(len(window)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
                close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
                found.update(zip(window[close].tolist(), item[close].tolist()))
        return found

    def _known(self, hashes: np.ndarray, size: int, length: int) -> np.ndarray:
        listed = self.known[size, length]
        return listed[np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)] == hashes

    def matches(self, words: Words, min_similarity: float) -> list[dict]:
        """The best window of each item that reaches ``min_similarity``, by order of the items."""
        best: dict[int, tuple[float, int, int]] = {}
        for size, lengths in self.sizes.items():
            hashes = words.shingles(size)
            at = np.flatnonzero(self.maybe[size][(hashes >> np.uint64(44)).astype(np.int64)])
            at = at[self._known(hashes[at], size, 0)]
            for length, members in lengths.items() if len(at) else ():
                least = min_similarity * length - 1e-9
                span = min(length, len(hashes))
                if len(at) < least:
                    continue
                hits = np.zeros(len(hashes) + 1, np.int64)
                hits[1 + at[self._known(hashes[at], size, length)]] = 1
                hits = np.cumsum(hits)
                starts = np.flatnonzero(hits[span:] - hits[:-span] >= least)
                for group in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1) if len(starts) else ():
                    for window, item in sorted(self.near(_fingerprints(hashes, group, span), length)):
                        if item not in members:  # it has shorter shingles
                            continue
                        start = int(group[window])
                        similarity = self._similarity(hashes[start : start + span], item)
                        if similarity >= min_similarity and similarity > best.get(item, (0.0,))[0]:
                            best[item] = (similarity, start, span + size - 1)
        return [
            {"item": self.items[item][0], "similarity": s, "first_word": start, "words": n}
            for item, (s, start, n) in sorted(best.items())
        ]

    def _similarity(self, window: np.ndarray, item: int) -> float:
        _, shingles, counts = self.items[item]
        own, own_counts = np.unique(window, return_counts=True)
        _, left, right = np.intersect1d(own, shingles, assume_unique=True, return_indices=True)
        shared = int(np.minimum(own_counts[left], counts[right]).sum())
        return shared / (len(window) + int(counts.sum()) - shared)


def _match_column(items: list[tuple[int, str]], shingle_words: int, min_similarity: float):
    @F.arrow_udf(MATCHES)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items, shingle_words)
        kind = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())]))
        for texts in batches:
            yield pa.array([index.matches(Words(t.as_py()), min_similarity) for t in texts], kind)

    return of(F.col("text"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, items_per_pass: int = 5_000
) -> DataFrame:
    """``docs`` with a column ``_leaks``: the benchmark items found in each text, or an empty array; it replaces one of that name.

    ``benchmark`` is ``(item_id, text)`` and stands in ``_leaks.item`` by its ``item_id``. Items are
    sent to the tasks ``items_per_pass`` at a time; a larger benchmark takes more passes over the
    column, never more memory. Case and ASCII punctuation do not count. An item of fewer than
    ``shingle_words`` words is one shingle; one without words, or null, matches nothing, and so does
    a null or empty document. Repeated rows on either side are judged alike.
    """
    listed = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = max(1, -(-listed.count() // items_per_pass))
    found = docs
    for number in range(passes):
        part = listed.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        items = [(row[0], row[1]) for row in part.collect()]
        leaks = _match_column(items, shingle_words, min_similarity)
        found = found.withColumn("_leaks", F.concat("_leaks", leaks) if number else leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    found = find_leaks(packed(docs, "text"), benchmark, shingle_words, min_similarity)
    return unpacked(found.where(F.size("_leaks") == 0), docs.columns)


def leaked_items(spark, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it; documents without one are not listed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("_leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.similarity", "leak.first_word", "leak.words"
    )
