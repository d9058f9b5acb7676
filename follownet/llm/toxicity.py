"""Toxicity categories predicted in sequence by a chain of linear classifiers.

Each category's model sees the words of the text and the probabilities of all earlier categories.
While training, those earlier probabilities come from models that did not see the document
(out-of-fold), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.llm.linear import WORD_SUPPORT, ChosenWords, Logistic, logit, telling_words
from follownet.llm.samples import labelled_sample, packed, unpacked

FOLDS = 3


class Chain:
    """One model per category, in order, each fitted on the rows whose label for it is not NaN."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        fold = np.arange(len(x)) % FOLDS
        self.models = []
        #: How many labels each model has seen.
        self.support = [int(n) for n in (~np.isnan(labels)).sum(axis=0)]
        for y in labels.T:
            known = ~np.isnan(y)
            self.models.append(Logistic(x[known], y[known]))
            unseen = np.empty(len(x))
            for k in range(FOLDS):
                unseen[fold == k] = Logistic(x[known & (fold != k)], y[known & (fold != k)])(x[fold == k])
            x = np.column_stack([x, logit(unseen)])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        found = []
        for model in self.models:
            found.append(model(x))
            x = np.column_stack([x, logit(found[-1])])
        return np.column_stack(found)


def _word_column(chosen: ChosenWords):
    """A column function: a byte for each chosen word, 1 if the text holds it."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.uint8).tobytes() for row in chosen.rows(text.as_py() for text in texts)], pa.binary())

    return of


def _fitted(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 4_000, words: int = 300) -> tuple[ChosenWords, Chain]:
    names = [f"_{c}" for c in categories]
    drawn = labelled_sample(docs.select("doc_id", "text"), labels, categories, sample, partly=True)
    chosen = ChosenWords(telling_words(drawn, names, min(words, drawn.count() // WORD_SUPPORT)))
    rows = drawn.orderBy("doc_id", *names).select(_word_column(chosen)("text").alias("x"), F.array(*names).alias("y")).collect()
    x = np.frombuffer(b"".join(row.x for row in rows), np.uint8).reshape(len(rows), len(chosen.index)).astype(float)
    return chosen, Chain(x, np.array([row.y for row in rows], float).reshape(-1, len(categories)))


def _scored(docs: DataFrame, chosen: ChosenWords, chain: Chain) -> DataFrame:
    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(chain(chosen.rows(text.as_py() for text in texts))), pa.list_(pa.float64()))

    return docs.withColumn("_toxicity", score("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 4_000, words: int = 300) -> DataFrame:
    """``docs`` with ``_toxicity``, an array of one probability per category, in their order; it replaces a column of that name.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; where one is null, the row still
    counts for the others. The models are fitted on at most ``sample`` labelled documents and
    ``words`` words. Without labels, every probability is one half. Null and empty texts get the
    score of a text without any of the words. Every row is scored, repeated rows alike.
    """
    return _scored(docs, *_fitted(docs, labels, categories, sample, words))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """Categories from verdicts: abuse within ordinary prose, abuse within junk text, and toxic at all."""
    return labels.select(
        "doc_id", (F.col("toxic") * F.col("quality")).alias("abusive_prose"),
        (F.col("toxic") * (1 - F.col("quality"))).alias("abusive_junk"), "toxic",
    )


#: The verdict comes last, so that it rests on the probabilities of the others too.
CATEGORIES = ["abusive_prose", "abusive_junk", "toxic"]


def _judged(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, Column]:
    """``docs`` with ``_toxicity`` for ``CATEGORIES``, and the verdict: nothing is toxic while no label tells what is."""
    chosen, chain = _fitted(docs, toxicity_labels(labels), CATEGORIES)
    place = CATEGORIES.index("toxic")
    verdict = F.element_at("_toxicity", place + 1) >= threshold if chain.support[place] else F.lit(False)
    return _scored(docs, chosen, chain), verdict


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose probability of being toxic is below ``threshold``, all columns unchanged.

    Without a usable label every row stays.
    """
    scored, toxic = _judged(packed(docs, "doc_id", "text"), labels, threshold)
    return unpacked(scored.where(~toxic), docs.columns)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Every document with its probability for each toxicity category and the verdict on it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored, toxic = _judged(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select(
        "doc_id", *(F.element_at("_toxicity", i + 1).alias(f"p_{c}") for i, c in enumerate(CATEGORIES)),
        toxic.alias("toxic"),
    )
