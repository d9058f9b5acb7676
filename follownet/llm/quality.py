"""Document quality by co-training two classifiers that look at different things.

One reads the content (words and punctuation), the other the page's metadata: source, language,
length and layout. In every round all unlabelled documents are read by both, and what one is sure of
becomes a label for the other. The executors sum up what these labels would change in the other
classifier, so only a few numbers travel, however many documents take part. At the end both are
calibrated on labelled documents kept aside, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.llm.linear import WORD_SUPPORT, ChosenWords, Logistic, logit, sigmoid, telling_words
from follownet.llm.samples import labelled_sample
from follownet.session import cut_lineage

LAYOUT, PLACES = 8, 16
ROUNDS = 5
SURE = 0.95
#: Sums of this many tasks are added up by one.
FEWEST = 16


def metadata_row(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Length and layout of a page, and one mark each for its source and language."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(data, minlength=256)
    n, lines, spaces = len(data) + 1, seen[10] + 1, seen[32] + 1
    letters = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum()
    words = (text or "").split()
    row = np.zeros(LAYOUT + 2 * PLACES)
    row[:LAYOUT] = (len(set(words)) + 1) / np.sqrt(len(words) + 1), len(words) / (len(set(words)) + 1), np.log(n), np.log(n / lines), np.log(n / spaces), letters / n, seen[48:58].sum() / n, (n - 1 - letters - spaces - lines) / n
    for at, value in ((LAYOUT, source), (LAYOUT + PLACES, lang)):
        row[at + xxhash.xxh32_intdigest(value or "") % PLACES] = 1
    return row


def _exchanged(features: DataFrame, models: list[Logistic]) -> list[list[np.ndarray]]:
    """By model and class, the pull of all documents that the other model is sure about, after their number."""
    sizes = [len(model.weights) * (len(model.weights) + 1) + 1 for model in models for _ in (0, 1)]

    def pulls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(size) for size in sizes]
        for batch in batches:
            views = _matrices(batch, len(models[0].scale))
            guesses = [model(view) for model, view in zip(models, views)]
            for total, (taker, label) in zip(found, ((0, 0), (0, 1), (1, 0), (1, 1))):
                p = guesses[1 - taker]
                rows = views[taker][(p if label else 1 - p) >= SURE]
                total += np.append(len(rows), models[taker].pull(rows, np.full(len(rows), float(label))))
        yield pa.record_batch({"pull": pa.array([np.concatenate(found).tobytes()], pa.binary())})

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(pull.as_py()) for batch in batches for pull in batch.column("pull")), np.zeros(sum(sizes)))
        yield pa.record_batch({"pull": pa.array([total.tobytes()], pa.binary())})

    parts, rows = features.rdd.getNumPartitions(), features.mapInArrow(pulls, "pull binary")
    while parts > FEWEST:
        parts = -(-parts // FEWEST)
        rows = rows.repartition(parts).mapInArrow(added, "pull binary")
    total = sum((np.frombuffer(row.pull) for row in rows.collect()), np.zeros(sum(sizes)))
    found = np.split(total, np.cumsum(sizes)[:-1])
    return [found[:2], found[2:]]


def _matrices(rows: pa.RecordBatch | pa.Table, words: int) -> list[np.ndarray]:
    """Both views of documents from their features, a row for each."""
    return [
        np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(rows.num_rows, width).astype(float)
        for name, kind, width in (("content", np.uint8, words), ("meta", "<f8", LAYOUT + 2 * PLACES))
    ]


class CoTrained:
    """The two calibrated classifiers."""

    def __init__(self, views: list[np.ndarray], y: np.ndarray, unlabelled: DataFrame):
        aside = np.arange(len(y)) % 4 == 3
        known = [view[~aside] for view in views]
        self.models = [Logistic(view, y[~aside]) for view in known]
        for _ in range(ROUNDS if 0 < y[~aside].sum() < (~aside).sum() else 0):
            for model, view, found in zip(self.models, known, _exchanged(unlabelled, self.models)):
                # However many documents of a class there are, they weigh as much as the given ones of that class.
                pull = model.pull(view, y[~aside])
                for label, total in enumerate(found):
                    pull += total[1:].reshape(pull.shape) * (y[~aside] == label).sum() / max(1, total[0])
                model.improve(pull)
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.prior = float(logit(np.array(share)))
        self.calibrated = [Logistic(logit(model(view[aside]))[:, None], y[aside]) for model, view in zip(self.models, views)]

    def __call__(self, content: np.ndarray, meta: np.ndarray) -> np.ndarray:
        """Columns: probability by content, by metadata, and by both together."""
        one, two = (c(logit(m(x))[:, None]) for c, m, x in zip(self.calibrated, self.models, (content, meta)))
        return np.column_stack([one, two, sigmoid(logit(one) + logit(two) - self.prior)])


def _features(chosen: ChosenWords):
    """A column function of text, source and language: both views as bytes."""

    @F.arrow_udf("struct<content:binary,meta:binary>")
    def of(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        some = list(zip(texts.to_pylist(), sources.to_pylist(), langs.to_pylist()))
        content = [row.astype(np.uint8).tobytes() for row in chosen.rows(text for text, _, _ in some)]
        meta = [metadata_row(*row).astype("<f8").tobytes() for row in some]
        return pa.StructArray.from_arrays([pa.array(content, pa.binary()), pa.array(meta, pa.binary())], ["content", "meta"])

    return of


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4_000, words: int = 300) -> DataFrame:
    """``docs`` with ``_quality``: probabilities of good quality by content, by metadata and combined.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has ``doc_id`` and a 0/1
    ``quality``. At most ``sample`` labelled documents are used; every document without a label takes
    part in co-training. All rows are scored, repeated ones alike. Nulls count as empty. Without labels,
    the score is one half. A column named ``_quality`` is replaced.
    """
    parts = ["text", "source", "lang"]
    drawn = labelled_sample(docs.select("doc_id", *parts), labels, ["quality"], sample)
    chosen = ChosenWords(telling_words(drawn, ["_quality"], min(words, drawn.count() // WORD_SUPPORT)))
    features = _features(chosen)
    rows = drawn.orderBy("doc_id", "_quality").select(features(*parts).alias("f"), "_quality").select("f.*", "_quality").toArrow()
    y = np.array(rows.column("_quality").to_pylist(), float)
    free = docs.select("doc_id", features(*parts).alias("f")).join(labels.select("doc_id"), "doc_id", "left_anti").select("f.*")
    model = CoTrained(_matrices(rows, len(chosen.index)), y, cut_lineage(free) if len(y) else free)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            some = list(zip(*(column.to_pylist() for column in columns)))
            meta = np.array([metadata_row(*row) for row in some]).reshape(len(some), LAYOUT + 2 * PLACES)
            yield pa.array(list(model(chosen.rows(text for text, _, _ in some), meta)), pa.list_(pa.float64()))

    return docs.withColumn("_quality", score(*parts))


def quality_scores(spark, folder: str) -> DataFrame:
    """Every document with the quality that content, metadata and both together give it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    names = ("content_quality", "metadata_quality", "quality")
    return scored.select(
        "doc_id", *(F.element_at("_quality", i + 1).alias(name) for i, name in enumerate(names)),
        (F.element_at("_quality", 3) >= 0.5).alias("kept"),
    )
