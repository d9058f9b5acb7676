import re
import string

import numpy as np
import xxhash
from corpus import SCHEMA, odd_texts, prose, table

from follownet.llm.simhash import anchors, keep_one_of_each, near_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_every_word_is_near_exactly_one_anchor():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500).astype(np.uint32)
    near = np.bitwise_count(words[:, None] ^ anchors()) <= 3
    assert (near.sum(axis=1) == 1).all()


def test_groups_equal_brute_force(spark):
    base = prose(5, 400)
    texts = odd_texts() + [base] + [base.replace(w, "changed", 1) for w in base.split()[:40:4]]
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fp % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(prints, 4)


def test_one_whole_row_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    docs = docs.union(docs)  # every row twice
    kept = keep_one_of_each(docs)
    groups = near_duplicates(docs).select("component_id").distinct().count()
    assert kept.columns == docs.columns and kept.count() == groups
    assert {r.doc_id for r in kept.collect()} >= {0, 3, 5}


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, prose(1), None, None, None, None, None), (None, prose(2), None, None, None, None, None), (4, prose(2), None, None, None, None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.text) for r in kept) == sorted([(True, prose(1)), (False, prose(2))])
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
