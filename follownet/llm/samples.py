"""Bounded training samples of labelled documents, and rows that keep columns of any name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.session import cut_lineage


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], size: int, partly: bool = False) -> DataFrame:
    """Up to ``size`` labelled documents with all of ``columns`` known, the same ones on every run, as a written table.

    With ``partly``, one known column is enough, and the others can be null. The labels are drawn
    first, by a hash of their id, so only a bounded table meets the documents. Of several documents
    with one id, the first in order of their columns is taken.
    """
    drawn = (
        labels.select(F.col("doc_id").alias("_id"), *(F.col(c).cast("double").alias(f"_{c}") for c in columns))
        .dropna(subset=["_id"]).dropna("all" if partly else "any", subset=[f"_{c}" for c in columns])
        .orderBy(F.xxhash64("_id"), "_id", *(f"_{c}" for c in columns)).limit(size)
    )
    own = [F.col(c) for c in docs.columns]
    one = docs.join(F.broadcast(drawn.select("_id").distinct()), F.col("doc_id") == F.col("_id")).groupBy("_id").agg(F.min(F.struct(*own)).alias("_doc"))
    return cut_lineage(one.join(F.broadcast(drawn), "_id").select("_doc.*", *(f"_{c}" for c in columns)))


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside a struct ``_row`` of all columns, so that no name of a column can clash with a later one."""
    return docs.select(*columns, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns out of ``_row``."""
    return rows.select(*(F.col(f"_row.`{c}`").alias(c) for c in columns))
