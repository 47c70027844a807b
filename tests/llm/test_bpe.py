import hashlib
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from faultscope.llm import bpe
from faultscope.llm.corpus import documents


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_random_texts_equal_the_library(path):
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = bpe.PairEncoder(file.read())
    rng = random.Random(4)
    letters = ["abcdefghijklmnopqrstuvwxyz", "aab ", "the in er on ss'S ", "éÉéßΣσ İı ​\u0085\xa0　",
               "\x1c\x1f\x1d \t\r\n\x0b", "0123 ٣²½ a", "!?.,<|>*# ", "漢字かな \U0001f600\U0001f1e9", "<|endoftext|>x "]
    for k in range(6000):
        pool = rng.choice(letters) if k % 3 else "".join(letters)
        text = "".join(rng.choice(pool) for _ in range(rng.randint(0, 40)))
        text = text + "<|endoftext|>" + text[:3] if k % 50 == 0 else text
        want = tokenizer.encode(text, add_special_tokens=False).ids
        ids, decoded = encoder.encode(text)
        assert ids == " ".join(map(str, want)), repr(text)
        assert decoded == tokenizer.decode(want, skip_special_tokens=False), repr(text)


def test_documents_equal_the_library(spark, small, odd_docs, path):
    tokenizer = Tokenizer.from_file(path)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for docs in (documents(spark, small).select("doc_id", "text"), odd_docs):
        want = Counter()
        for r in docs.collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
            want[r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))] += 1
        assert Counter(map(tuple, bpe.encode_documents(docs, path).collect())) == want
    row = bpe.encode_documents(odd_docs.filter("doc_id = 4"), path, with_ids=True).first()
    assert len(row.ids) == row.n_tokens == 3 and row.decoded == "one</w> two</w> three</w>"
    assert bpe.encode_documents(odd_docs.limit(0), path).count() == 0
