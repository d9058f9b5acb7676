import os

from corpus import SCHEMA, odd_texts, prose, table

from follownet.llm.leaks import without_leaks
from follownet.llm.quality import score_quality
from follownet.llm.samples import labelled_sample
from follownet.llm.toxicity import CATEGORIES, score_toxicity, toxicity_labels, without_toxic


def held_out(spark, data_root):
    """Documents with labels, and the half of the labels that training may see."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), labels, labels.where("doc_id % 2 = 0")


def accuracy(scored, labels, column):
    rows = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").select("p", column).collect()
    return sum((r.p >= 0.5) == (r[column] == 1) for r in rows) / len(rows)


def test_held_out_toxicity(spark, data_root):
    docs, labels, known = held_out(spark, data_root)
    scored = score_toxicity(docs, toxicity_labels(known), CATEGORIES).selectExpr("doc_id", "element_at(_toxicity, -1) as p")
    assert accuracy(scored, labels, "toxic") > 0.98


def test_held_out_quality(spark, data_root):
    docs, labels, known = held_out(spark, data_root)
    scored = score_quality(docs, known).selectExpr("doc_id", "_quality[2] as p")
    assert accuracy(scored, labels, "quality") > 0.97


def test_toxicity_filter_without_labels_or_without_quality(spark):
    # Made-up texts: an invented word stands for abuse in every fourth one.
    docs = table(spark, [prose(i) + (" grumblefrotz" if i % 4 == 0 else "") for i in range(80)])
    labels = spark.createDataFrame([(i, None, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    assert without_toxic(docs, labels.limit(0)).count() == 80
    assert without_toxic(docs, labels.limit(0), threshold=0.3).count() == 80
    assert {r.doc_id for r in without_toxic(docs, labels).collect()} == {i for i in range(80) if i % 4}


def test_filters_keep_columns_of_any_name(spark):
    names = ["doc_id", "text", "_leaks", "_toxicity", "_quality", "_row", "_id", "a.b"]
    docs = spark.createDataFrame([(i, prose(i), 1, "t", "q", "r", i, "dot") for i in range(12)], ", ".join(
        f"`{n}` {k}" for n, k in zip(names, ["long", "string", "int", "string", "string", "string", "long", "string"])
    ))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(3))], "item_id long, text string")
    for kept, n in ((without_toxic(docs, labels), 12), (without_leaks(docs, benchmark), 11)):
        rows = kept.collect()
        assert kept.columns == names and len(rows) == n and all(tuple(r)[2:] == (1, "t", "q", "r", r.doc_id, "dot") for r in rows)


def test_copies_of_a_labelled_document_count_once(spark):
    docs = table(spark, ["a", "b"])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert labelled_sample(docs.union(docs).union(docs).select("doc_id", "text"), labels, ["quality"], 5).count() == 2


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, odd_texts())
    labels = spark.createDataFrame([(3, 1, 0), (4, None, 1), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert without_toxic(docs, labels).columns == docs.columns
    assert score_toxicity(docs, toxicity_labels(labels), CATEGORIES).count() == docs.count()
    assert score_quality(docs, labels).where("_quality[2] between 0 and 1").count() == docs.count()
    none = labels.limit(0)
    assert {r["_toxicity"][0] for r in score_toxicity(docs, toxicity_labels(none), CATEGORIES).collect()} == {0.5}
    assert score_quality(docs, none).where("_quality[2] = 0.5").count() == docs.count()
    assert score_toxicity(spark.createDataFrame([], SCHEMA), toxicity_labels(labels), CATEGORIES).collect() == []
    assert score_quality(spark.createDataFrame([], SCHEMA), labels).collect() == []
