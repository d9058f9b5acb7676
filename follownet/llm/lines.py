"""Repeated lines: menus, licence notes and other text that many documents share, line by line.

Lines travel as 128-bit hashes. They are range-partitioned by hash and document, so one very
frequent line is spread over as many partitions as it needs, and sorted by document and position
inside each partition. Streaming through that order marks the first occurrence in each document;
counting those marks gives the number of documents per line with one small pre-aggregated shuffle.
What comes back per document is a compressed bitmap of the lines to keep, not text. Everything
runs as built-in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from follownet.session import cut_lineage, shuffle_partitions

BLANK = " \t\n\x0b\f\r"
DOCUMENT = ["doc_id", "text_hash"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space at the ends and ASCII case do not count."""
    bare = F.btrim(line, F.lit(BLANK))
    lowered = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(lowered)  # lower() is much faster


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def dropped_lines(docs: DataFrame, min_documents: int, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``(doc_id, text_hash, bitmap)`` for the documents that lose a line.

    A line goes when its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents; ``keep_first`` spares its first occurrence, by ``doc_id`` and
    position. ``bitmap`` holds ``(word, keep)`` for each run of 64 lines that loses one: bit ``b``
    of ``keep`` is 1 if line ``64 * word + b`` stays. Runs without a loss are left out.

    Rows with the same ``doc_id`` and text are one document; equal ids with other text are not.
    A null ``doc_id`` is a value like any other, a null text is empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    key = line_key(F.col("line"))
    lines = (
        docs.select("doc_id", _text_hash(F.col("text")).alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select(*DOCUMENT, "pos", key.alias("key")).where(F.char_length("key") >= max(1, min_length))
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *DOCUMENT, "pos")
    ).persist()  # finding the range bounds reads them once more
    order = ["h1", "h2", *DOCUMENT]
    in_document = Window.partitionBy(*order).orderBy("pos")
    occurrences = cut_lineage(
        lines.repartitionByRange(shuffle_partitions(spark), *order)
        .sortWithinPartitions(*order, "pos")
        .withColumn("first", F.row_number().over(in_document) == 1)
    )
    lines.unpersist()
    # Written, so that Spark knows its size: it broadcasts a small table and can split hot lines beside a large one.
    frequent = cut_lineage(
        occurrences.where("first").groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*DOCUMENT, "pos")).alias("earliest"))
        .where(F.col("n") >= min_documents)
    )
    dropped = occurrences.join(frequent, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct(*DOCUMENT, "pos").eqNullSafe(F.col("earliest")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    words = dropped.groupBy(*DOCUMENT, F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("keep")
    )
    return words.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "keep"))).alias("bitmap"))


def without_dropped(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with ``_kept`` (the remaining lines), ``_n_lines`` and ``_n_dropped`` beside a struct ``_row``."""
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
        F.col("doc_id").alias("_id"), _text_hash(F.col("text")).alias("_hash"),
    )
    same = keyed["_id"].eqNullSafe(dropped["doc_id"]) & (keyed["_hash"] == dropped["text_hash"])
    lost = F.expr(
        "flatten(transform(bitmap, w -> transform(filter(sequence(0, 63), b -> bit_get(w.keep, b) = 0), b -> w.word * 64 + b)))"
    )
    joined = keyed.join(dropped, same, "left").select("_row", _lines(F.col("_row.text")).alias("_lines"), lost.alias("_lost"))
    kept = F.expr(
        "if(_lost is null, _lines, transform(array_except(sequence(0, size(_lines) - 1), _lost), i -> _lines[i]))"
    )
    return joined.select(
        "_row", kept.alias("_kept"), F.size("_lines").cast("long").alias("_n_lines"),
        F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("_n_dropped"),
    )


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` with all columns, repeated lines cut from ``text`` and ``n_chars``, if there, brought up to date."""
    parts = without_dropped(docs, dropped_lines(docs, min_documents, min_length, keep_first))
    text = F.when(F.col("_n_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("_row.text"))
    new = {"text": text, "n_chars": F.when(F.col("_n_dropped") > 0, F.char_length(text)).otherwise(F.col("_row.n_chars"))
           if "n_chars" in docs.columns else None}
    return parts.select(*(
        (new[c].cast(docs.schema[c].dataType) if new.get(c) is not None else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns
    ))


def line_report(spark, folder: str) -> DataFrame:
    """Every document's lines, how many went because ten documents or more share them, and what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    parts = without_dropped(docs, dropped_lines(docs, min_documents=10))
    return parts.select(
        "_row.doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.array_join("_kept", "\n").cast("binary"), 256).alias("kept_sha256"),
    )
