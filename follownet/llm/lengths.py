"""Exact histogram of encoded lengths, which answers what any context limit would keep or cut."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.tokens import token_ids, tokenizer_dir
from follownet.session import cut_lineage

BAND = 1024


def token_count(folder: str):
    """A column function: number of tokens in a text, 0 for null."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(folder, text.as_py())) for text in texts], pa.int64())

    return of


def length_histogram(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``(length, documents)``: how many texts have each number of tokens; null and empty texts have 0."""
    count = token_count(tokenizer_dir(tokenizers))
    return docs.select(count("text").alias("length")).groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit that equals a length in the histogram means for the corpus.

    ``documents`` and ``tokens`` of exactly this length; ``documents_over`` and ``tokens_over`` of
    the longer ones; ``kept_tokens`` if every document is cut to the limit and ``cut_tokens`` that
    this loses; ``fitting_share``, the share of documents that fit, which read backwards gives every
    quantile. A limit between two lengths keeps ``kept_tokens`` of the shorter one plus the
    difference times its ``documents_over``. An empty histogram gives no rows.

    Sums run over bands of lengths first and inside each band next, so no task sees all lengths.
    """
    sized = histogram.select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / BAND).alias("band")
    )
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = sized.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"), F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(every).alias("all_documents"), F.sum("t").over(every).alias("all_tokens"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = sized.join(bands, "band").withColumns({
        "documents_over": F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_above"),
        "tokens_over": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_above"),
    })
    cut = F.col("tokens_over") - F.col("length") * F.col("documents_over")
    return summed.select(
        "length", "documents", "tokens", "documents_over", "tokens_over", (F.col("all_tokens") - cut).alias("kept_tokens"), cut.alias("cut_tokens"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("fitting_share"),
    )


def context_limit_report(spark, folder: str) -> DataFrame:
    """Totals for every context limit over the whole documents, from one pass of counting tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text")
    return context_limits(cut_lineage(length_histogram(docs)))
