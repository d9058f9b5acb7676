import re
from collections import Counter

import numpy as np
from corpus import SCHEMA, odd_texts, table

from follownet.llm.automata import Union, decode, encode
from follownet.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, min_count, max_words, top):
    """The same phrases by counting every run of words."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        score, k, l, r = min(
            (2000000 * a // (l + r), k, l, r) for k in range(1, len(words))
            for l, r in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])]
        )
        found[(lang, *words)] = (a, l, r, totals[lang], score)
    absorbed = {
        (lang, *words[i : i + m]) for (lang, *words), (n, *_) in found.items() for m in range(2, len(words)) for i in range(len(words) - m + 1)
        if 100 * n >= 80 * found[(lang, *words[i : i + m])][0]
    }
    result = []
    for lang in totals:
        own = [(" ".join(p[1:]), *v) for p, v in found.items() if p[0] == lang and p not in absorbed]
        own.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        result += [(lang, i + 1, *x) for i, x in enumerate(own[:top])]
    return sorted(result)


def test_phrases_equal_direct_counts(spark):
    rng = np.random.default_rng(5)
    words = ["the", "The", "of", "new", "york", "città", "a\x00b", "x", "y", "z w", "😀"]
    texts = [
        "".join(words[w] + [" ", " ", " ", "  \t", ", ", "\n", ". "][s] for w, s in zip(rng.integers(0, 11, 80), rng.integers(0, 7, 80)))
        for _ in range(60)
    ] + ["In New York city we meet"] * 20 + odd_texts()
    langs = ["en", "fr", None, "und"]
    rows = [(t, langs[i % 4] if i < 60 else "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, path int, word string").repartition(5)
    for min_count, max_words, top in ((3, 4, 2000), (8, 4, 7), (2, 2, 50), (2, 3, 30)):
        assert sorted(map(tuple, collocations(docs, min_count, max_words, top).collect())) == direct(rows, min_count, max_words, top)


def test_no_text_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(table(spark, [None, "", "one"]), min_count=1).count() == 0


def test_automata_keep_and_add_up_counts():
    rng = np.random.default_rng(1)
    expected, union = Counter(), Union(4, slack=50)
    for _ in range(20):
        rows = {}
        for _ in range(30):
            path = rng.integers(1, 4, rng.integers(1, 5)).tolist()
            rows[tuple(path + [0] * (4 - len(path)))] = int(rng.integers(1, 9))
        expected.update(rows)
        paths = np.array(sorted(rows), np.uint64)
        union.add(*decode(encode(paths, np.array([rows[k] for k in sorted(rows)], np.uint64))))
    paths, weights = union.total()
    assert dict(zip(map(tuple, paths.tolist()), weights.tolist())) == dict(expected)
