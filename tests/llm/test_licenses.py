import re

import numpy as np
from corpus import SCHEMA, odd_texts, prose, table

from follownet.llm.license_texts import NOTICES, PHRASES
from follownet.llm.licenses import SuffixAutomaton, document_licenses, license_spans

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(text):
    words = words_of(text)
    return sorted(
        (label, i) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_matches_are_the_longest_runs():
    rng = np.random.default_rng(2)
    for _ in range(30):
        texts = [rng.integers(1, 4, rng.integers(1, 12)).tolist() for _ in range(4)]
        automaton = SuffixAutomaton(texts)
        query = rng.integers(1, 5, 40).tolist()
        for at, (state, size) in enumerate(automaton.matches(query), 1):
            ends = {(n, e) for n, t in enumerate(texts) for e in range(size, len(t) + 1) if t[e - size : e] == query[at - size : at]}
            longer = query[max(0, at - size - 1) : at]
            assert size == 0 or automaton.ends[state] == ends
            assert len(longer) == size or not any(t[i : i + size + 1] == longer for t in texts for i in range(len(t)))


def test_every_phrase_is_found(spark, folder_of):
    texts = odd_texts() + [
        "The MIT\n-- License! the apache, LICENSE. mit license mit license", "mit licenses", "éMIT license", "permit license",
        "GNU General Public License and general public  general public license", prose(4) + " Apache License " + prose(5),
    ]
    found = {r.doc_id: r for r in license_spans(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_words == len(words_of(text))
        assert sorted(map(tuple, found[i].phrases)) == places(text)
    folder = folder_of(documents=([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    for r in document_licenses(spark, folder).collect():
        own = places(texts[r.doc_id])
        starts = [start for _, start in own]
        assert (r.n_base, r.first_word, r.last_word) == (len(own), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for label, _ in own}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and r.score == float(bool(own))


def test_notices_are_found_whole_and_changed_and_nowhere_else(spark):
    texts, expected = [], []
    for label, notices in NOTICES.items():
        for notice in notices:
            texts.append(f"{prose(1, 30)} {notice} {prose(2, 30)}")
            expected.append((label, 30, 30 + len(words_of(notice)), 1.0))
    found = {r.doc_id: r.notices for r in license_spans(table(spark, texts)).collect()}
    assert [tuple(found[i][0]) for i in range(len(texts))] == expected and all(len(f) == 1 for f in found.values())
    reworded = NOTICES["mit"][0].replace("Software", "Library")  # a word that the notice repeats
    other = [reworded, "\n".join(prose(i) for i in range(50)), "the software is free and the license is in this file", reworded + prose(3) + NOTICES["isc"][0]]
    labels = {r.doc_id: [n.label for n in r.notices] for r in license_spans(table(spark, other)).collect()}
    assert labels == {0: ["mit"], 1: [], 2: [], 3: ["mit", "isc"]}
    assert license_spans(spark.createDataFrame([], SCHEMA)).count() == 0
