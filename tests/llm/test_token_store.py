import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultscope.llm import token_store as ts
from faultscope.llm.corpus import documents


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 64).flatmap(lambda b: st.integers(0, (1 << b) - 1)), max_size=200))
def test_words_round_trip(numbers):
    words = ts.pack_words(np.array(numbers, np.uint64))
    assert ts.unpack_words(words, len(numbers)).tolist() == numbers
    ends = words.astype("<u8").view(np.uint8)[7::8]
    assert not len(ends) or ends.min() >= 16


def test_words_take_as_many_numbers_as_fit():
    assert len(ts.pack_words(np.ones(120))) == 2
    assert len(ts.pack_words(np.full(8, 30_000))) == 2
    assert len(ts.pack_words(np.full(8, 33_000))) == 3


def test_blocks_keep_any_document_id():
    ids = [None, -2**63, -1, 0, 2**63 - 1]
    tokens = [np.arange(k, dtype=np.uint32) for k in range(5)]
    part, before, got, lengths, offsets, flat = ts.read_block(ts.write_block(ids, tokens, 3, 2**40))
    assert (part, before, got, lengths.tolist(), offsets.tolist()) == (3, 2**40, ids, [0, 1, 2, 3, 4], [0, 0, 1, 3, 6])
    assert flat.tolist() == np.concatenate(tokens).tolist()


@pytest.mark.parametrize("block_ids", [1, 1 << 17])
def test_documents_come_back_in_order(spark, small, odd_docs, tokenizer_dir, tmp_path, monkeypatch, block_ids):
    monkeypatch.setattr(ts, "BLOCKS_PER_FILE", 3)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    # white space of this length is made up
    spaces = spark.createDataFrame([(5, "a" + " " * 1_500_000 + "b"), (3, "\n" * 1_200_000)], "doc_id bigint, text string")
    clashing = odd_docs.selectExpr("*", "1 as ids", "2 as part", "3 as start")
    for k, docs in enumerate((documents(spark, small), clashing, spaces, odd_docs.limit(0))):
        ts.write_tokens(docs, str(tmp_path / str(k)), tokenizer_dir, block_ids)
        got = sorted(ts.read_tokens(spark, str(tmp_path / str(k))).collect(), key=lambda r: r.start)
        want = [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
                for r in docs.select("doc_id", "text").collect()]
        order = lambda r: (r[0] is not None, r)
        assert sorted(((r.doc_id, r.ids) for r in got), key=order) == sorted(want, key=order)
        ids = [(r.doc_id is not None, r.doc_id) for r in got]
        assert ids == sorted(ids)
        at = 0
        for r in got:
            assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
            at += r.n_tokens
