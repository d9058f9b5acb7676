import pytest
from corpus import SCHEMA, odd_texts, prose, table

from follownet.llm.repeats import find_repeats


def plain(texts, length):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        marked = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                marked[i : i + length] = b"\1" * length
            seen.add(window)
        result.append(bytes(b for b, m in zip(data, marked) if not m))
    return result


def test_cuts_equal_brute_force(spark):
    shared = prose(50, 30)
    texts = odd_texts() + [f"{prose(60 + i, 8)} {shared} {prose(70 + i, 8)}" for i in range(5)] + ["ab" * 300, "x" + "ab" * 80, "é" * 120, shared[:100], shared[:99]]
    found = {r.doc_id: r for r in find_repeats(table(spark, texts), 100).collect()}
    assert [found[i].kept for i in range(len(texts))] == plain(texts, 100)
    assert all(a.end < b.begin for r in found.values() for a, b in zip(r.cuts, r.cuts[1:]))


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, [prose(1), prose(1)])
    found = find_repeats(docs.union(docs)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in found) == [(0, len(prose(1)))] * 2 + [(1, 0)] * 2
    assert find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [31, 160])
def test_lengths_that_cannot_be_told_apart_are_refused(spark, length):
    with pytest.raises(ValueError, match="length"):
        find_repeats(table(spark, ["a"]), length)
