import os
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, odd_texts, table
from tokenizers import Tokenizer

from follownet.llm.genetic import best_fit, crossover, evolve
from follownet.llm.lengths import context_limits, length_histogram
from follownet.llm.packing import pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_restore_every_document_and_fill_sequences(spark, tokenizer):
    texts = odd_texts() + ["ends <|endoftext|> here"]
    docs = table(spark, texts)
    pieces = pack_documents(docs.union(docs.limit(3)), 256, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = {p.piece: p for p in pieces if p.doc_id == i}
        ids = [x for _, p in sorted(own.items()) for x in p.ids]
        assert ids == ids_of(tokenizer, text) + [0]
        assert all(own[k].length == 256 for k in own if k)
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own.values())
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 256
    assert len(ends) <= sum(best_fit(Counter(p.length for p in pieces), 256).values())
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_evolution_beats_best_fit_and_loses_nothing():
    counts = {6: 40, 5: 40, 4: 41, 3: 42, 2: 3}
    plain, evolved = best_fit(counts, 10), evolve([], counts, 10, generations=60, population=6, seed=1)
    rng = np.random.default_rng(3)
    for packing in (plain, evolved, crossover(plain, evolved, counts, 10, rng)):
        used = dict.fromkeys(counts, 0)
        for group, times in packing.items():
            assert sum(group) <= 10
            for length in group:
                used[length] += times
        assert used == counts
    assert sum(evolved.values()) <= sum(plain.values())


def test_context_limits_equal_direct_sums(spark, tokenizer):
    texts = odd_texts()
    lengths = np.array([len(ids_of(tokenizer, t)) for t in texts])
    rows = context_limits(length_histogram(table(spark, texts))).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert r.documents == (lengths == r.length).sum() and r.documents_over == (lengths > r.length).sum()
        assert r.kept_tokens == np.minimum(lengths, r.length).sum() and r.cut_tokens == lengths.sum() - r.kept_tokens
        assert r.fitting_share == pytest.approx((lengths <= r.length).mean())
    assert context_limits(length_histogram(spark.createDataFrame([], SCHEMA))).count() == 0


def test_very_long_white_space_is_packed_and_counted(spark, tokenizer):
    text = "start" + " " * 2_000_000 + "end"
    docs = table(spark, [text, "short"])
    ids = ids_of(tokenizer, text)
    pieces = pack_documents(docs, 2048, with_ids=True).where("doc_id = 0").orderBy("piece").collect()
    assert [x for p in pieces for x in p.ids] == ids + [0]
    assert len(ids) in {r.length for r in length_histogram(docs).collect()}
