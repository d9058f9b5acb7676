"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, the documents that the stage before left, and the folder of tables.
All stages but the last return documents with the columns they came with; the last returns the
pieces of the packed sequences. What a stage returns is written as Parquet before the next begins,
so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.llm.leaks import without_leaks
from follownet.llm.lines import drop_frequent_lines
from follownet.llm.packing import pack_documents
from follownet.llm.simhash import keep_one_of_each
from follownet.llm.toxicity import without_toxic
from follownet.session import cut_lineage


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain rejects go."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten documents or more share go from all of them."""
    return drop_frequent_lines(docs, min_documents=10)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_of_each(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the remaining documents goes in sequences of 2048 tokens."""
    return pack_documents(docs, sequence_length=2048)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
