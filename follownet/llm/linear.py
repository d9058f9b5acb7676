"""Small logistic models over chosen words, fitted on a bounded sample and applied to every text."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents needed for each word that a model looks at.
WORD_SUPPORT = 8
TOKEN = re.compile(r"\w+|[^\w\s]+")


def tokens(text: str | None) -> list[str]:
    """Words and runs of punctuation, in lower case."""
    return TOKEN.findall((text or "").lower())


def telling_words(sample: DataFrame, categories: list[str], size: int) -> list[str]:
    """The words of ``sample.text`` whose presence tells the 0/1 ``categories`` apart best.

    Words are counted on the executors; only the chosen ones come back. Labels may be null.
    """
    if not size:
        return []

    @F.arrow_udf("array<string>")
    def distinct_tokens(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(tokens(text.as_py()))) for text in texts], pa.list_(pa.string()))

    labels = sample.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in categories for f in (F.count, F.sum))).first()
    words = sample.select(F.explode(distinct_tokens("text")).alias("word"), *categories)
    counts = words.groupBy("word").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in categories for f in (F.count, F.sum)))
    scores = []
    for c in categories:
        n, seen = max(1, labels[f"count_{c}"]), F.col(f"count_{c}")
        share = (labels[f"sum_{c}"] or 0) / n
        spread = seen * share * (1 - share) * (1 - seen / (n + 1)) + 1e-9
        scores.append(F.when(seen > 2, F.pow(F.col(f"sum_{c}") - seen * share, 2) / (spread + 1)))
    best = counts.select("word", F.array_max(F.array(*scores)).alias("score")).dropna().orderBy(F.desc("score"), "word").limit(size)
    return [row.word for row in best.collect()]


class ChosenWords:
    """Tells which of some words a text holds."""

    def __init__(self, words: Iterable[str]):
        self.index = {word: i for i, word in enumerate(words)}

    def rows(self, texts: Iterable[str | None]) -> np.ndarray:
        """One row per text, with a 1 for each chosen word that it holds."""
        texts = list(texts)
        rows = np.zeros((len(texts), len(self.index)))
        for row, text in zip(rows, texts):
            row[[self.index[token] for token in self.index.keys() & tokens(text)]] = 1
        return rows


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class Logistic:
    """Logistic regression with a ridge penalty, fitted by Newton's method. One class alone gives its smoothed share."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 12):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.scale = np.maximum(np.abs(x).max(axis=0), 1e-9) if len(x) else np.ones(x.shape[1])
        self.weights = np.zeros(x.shape[1] + 1)
        self.weights[-1] = np.log(share / (1 - share))
        self.ridge = np.append(np.full(x.shape[1], penalty), 1e-3)
        if 0 < y.sum() < len(y):
            for _ in range(steps):
                if self.improve(self.pull(x, y)) < 1e-4:
                    break

    def pull(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How rows pull at the weights: below, the slope of their likelihood; above it, how the slope bends. Pulls add up."""
        design, p = np.hstack([x / self.scale, np.ones((len(x), 1))]), self(x)
        return np.vstack([(design.T * (p * (1 - p) + 1e-6)) @ design, (y - p) @ design])

    def improve(self, pull: np.ndarray) -> float:
        """One step of Newton's method; returns its greatest change."""
        step = np.linalg.solve(pull[:-1] + np.diag(self.ridge), pull[-1] - self.ridge * self.weights)
        self.weights += step / max(1.0, np.abs(step).max() / 4)
        return float(np.abs(step).max())

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid((x / self.scale) @ self.weights[:-1] + self.weights[-1])
