import string
from collections import Counter

from corpus import SCHEMA, odd_texts, table

from follownet.llm.lines import BLANK, drop_frequent_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(BLANK).translate(LOWER)


def test_frequent_lines_go_everywhere(spark):
    texts = odd_texts() + [f"Menu \nown {i}\n\n  MENU\t\nÉcole" for i in range(4)] + ["menu", "école\nmenu"]
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    found = {r.doc_id: r for r in drop_frequent_lines(table(spark, texts), min_documents=4).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 4]
        assert found[i].text == (text if len(kept) == len(lines) else "\n".join(kept))
        assert found[i].n_chars == (None if text is None else len(found[i].text))
        assert found[i]["_row"] == "x"


def test_first_occurrence_can_stay(spark):
    kept = drop_frequent_lines(table(spark, ["a\nx", "x\nb\nx", "X"]), min_documents=2, keep_first=True)
    assert [r.text for r in kept.orderBy("doc_id").collect()] == ["a\nx", "b", ""]


def test_repeated_rows_are_one_document(spark):
    docs = table(spark, ["same\nline"])
    docs = docs.union(docs).union(docs)
    assert [r.text for r in drop_frequent_lines(docs, min_documents=2).collect()] == ["same\nline"] * 3
    assert drop_frequent_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_without_python_on_the_executors(spark):
    plan = drop_frequent_lines(table(spark, ["a", "a"]), min_documents=2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
