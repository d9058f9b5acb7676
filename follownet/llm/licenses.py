"""Licence notices in documents, found whole, in part or reworded.

All notices and phrases go into one suffix automaton over words. Streaming a text through it gives
matching statistics: at each word, the longest run ending there that some notice also holds. Long
runs are chained in the order of the notice, so that a changed name or line does not hide it, and a
notice counts where enough of its words are covered.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.license_texts import NOTICES, PHRASES

#: ASCII letters in lower case, digits and all non-ASCII bytes make words; other ASCII parts them.
_WORDS = bytes(
    c if c > 127 or chr(c) in string.digits + string.ascii_lowercase else c + 32 if chr(c) in string.ascii_uppercase else 32
    for c in range(256)
)
PART = 1 << 22
MIN_RUN = 4
MAX_GAP = 40
MIN_COVERAGE = 0.6


class SuffixAutomaton:
    """Every run of words of several texts, with the places where each run ends."""

    def __init__(self, texts: list[list[int]]):
        self.arcs: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extended(last, word)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.arcs)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.arcs) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ``state`` and ``word`` make, parted from longer runs if need be."""
        target = self.arcs[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = part
            state = self.link[state]
        return part

    def _extended(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.arcs[last]:
            self.arcs[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """The state and length of the longest known run that ends at each word."""
        arcs, link, length = self.arcs, self.link, self.length
        state = size = 0
        for word in words:
            while state and word not in arcs[state]:
                state = link[state]
                size = length[state]
            if word in arcs[state]:
                state = arcs[state][word]
                size += 1
            yield state, size


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a few megabytes at a time."""
    plain = text.translate(_WORDS)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PART)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class Scanner:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, tuple[str, ...]]):
        self.known: dict[bytes, int] = {}
        self.labels = [*phrases.values(), *(label for label, texts in notices.items() for _ in texts)]
        self.n_phrases = len(phrases)
        texts = [
            [self.known.setdefault(word, len(self.known) + 1) for part in split_words(text.encode()) for word in part]
            for text in [*phrases, *(text for texts in notices.values() for text in texts)]
        ]
        self.sizes = [len(text) for text in texts]
        self.automaton = SuffixAutomaton(texts)
        self.base = len(self.known) + 1
        self.pairs = np.unique([a * self.base + b for text in texts for a, b in zip(text, text[1:])] or [0])
        whole = {(number, self.sizes[number]) for number in range(self.n_phrases)}
        self.phrases = [[] for _ in self.automaton.arcs]  # the phrases that a run of each state ends with
        for state in sorted(range(1, len(self.automaton.arcs)), key=self.automaton.length.__getitem__):
            own = [n for n, _ in whole & self.automaton.ends[state] if self.automaton.length[state] == self.sizes[n]]
            self.phrases[state] = own + self.phrases[self.automaton.link[state]]

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Number of words, ``(label, start)`` of phrases, and ``(label, start, end, coverage)`` of notices."""
        get = self.known.get
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array([get(w, 0) for w in part], np.int64) for part in split_words(text))])
        pairs = ids[:-1] * self.base + ids[1:]
        near = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
        places, runs = [], []
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist()):  # all neighbours in between stand together in a notice
            before = (0, 0)
            for at, found in enumerate(self.automaton.matches(ids[start:end].tolist()), start):
                state, size = found
                places += [(number, at + 1 - self.sizes[number]) for number in self.phrases[state] if self.sizes[number] <= size]
                if before[1] >= size and before[1] >= MIN_RUN:
                    runs.append((at, *before))
                before = found
            if before[1] >= MIN_RUN:
                runs.append((end, *before))
        return len(ids), [(self.labels[number], start) for number, start in places], self._notices(runs)

    def _notices(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs in the order of one notice that cover enough of it; of overlapping ones, the longest."""
        recent: dict[int, list[tuple[int, int, int, int]]] = {}  # by notice: end here, end there, words covered, start of the chain
        chains = []
        for end, state, size in runs:
            for number, there in sorted(self.automaton.ends[state]):
                if number < self.n_phrases:
                    continue
                open_ = recent[number] = [link for link in recent.get(number, []) if end - size - link[0] <= MAX_GAP]
                covered, start = max(
                    [(size, end - size)]
                    + [(c + min(size, there - t, end - e), s) for e, t, c, s in open_ if t < there and e < end],
                    key=lambda chain: (chain[0], chain[1]),
                )
                open_.append((end, there, covered, start))
                if covered >= MIN_COVERAGE * self.sizes[number]:
                    chains.append((-covered, -covered / self.sizes[number], number, start, end))
        taken: list[tuple[str, int, int, float]] = []
        for _, coverage, number, start, end in sorted(chains):
            if all(end <= a or b <= start for _, a, b, _ in taken):
                taken.append((self.labels[number], start, end, -coverage))
        return sorted(taken, key=lambda span: span[1])


@lru_cache(maxsize=4)
def _scanner(phrases: tuple, notices: tuple) -> Scanner:
    return Scanner(dict(phrases), dict(notices))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """What each document says about its licence, in places counted in words from 0.

    Columns: ``doc_id``; ``n_words``; ``phrases``, a list of ``(label, start)`` for every place where
    one of ``phrases`` stands; ``notices``, a list of ``(label, start, end, coverage)`` for every
    stretch that covers at least 60 % of one of ``notices``. A null text is empty; repeated rows are
    answered each; other columns are ignored.
    """
    given = tuple(phrases.items()), tuple((label, tuple(texts)) for label, texts in notices.items())

    @F.arrow_udf(
        "struct<n_words:long, phrases:array<struct<label:string,start:long>>,"
        "notices:array<struct<label:string,start:long,end:long,coverage:double>>>"
    )
    def scanned(texts: pa.Array) -> pa.Array:
        place = [("label", pa.string()), ("start", pa.int64())]
        span = pa.struct([*place, ("end", pa.int64()), ("coverage", pa.float64())])
        rows = [_scanner(*given).scan(text.as_py() or b"") for text in texts]
        return pa.StructArray.from_arrays([
            pa.array([n for n, _, _ in rows], pa.int64()),
            pa.array([[dict(zip(("label", "start"), p)) for p in found] for _, found, _ in rows], pa.list_(pa.struct(place))),
            pa.array([[dict(zip(("label", "start", "end", "coverage"), s)) for s in found] for _, _, found in rows], pa.list_(span)),
        ], ["n_words", "phrases", "notices"])

    return docs.select("doc_id", scanned(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all documents; ``score`` is the share of the best-covered notice, 1 for a phrase."""
    spans = license_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    starts, every = F.col("phrases.start"), F.concat("phrases.label", "notices.label")
    return spans.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(every)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))).alias("score"),
    )
