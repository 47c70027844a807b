import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from faultscope.llm import packing
from faultscope.llm.corpus import documents


def check_packing(rows, capacity):
    spans = defaultdict(list)
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for own in spans.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(spans)


def test_pieces_and_places(spark, small, odd_docs, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    # made up: white space of every kind, contractions and a special token's text
    spaced = spark.createDataFrame([(1, " a  b\n\n c \n d's <|endoftext|> x\t"), (2, "  two"), (3, "end  "),
                                    (4, "a\x1cb \x85c  d"), (5, "x<|endoftext|>y z")], "doc_id bigint, text string")
    for docs in (documents(spark, small).select("doc_id", "text"), odd_docs, spaced):
        rows = packing.pack_documents(docs, tokenizer_dir).collect()
        want = Counter()
        for r in docs.collect():
            ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
            start = 0
            while start < len(ids):
                end = start + ((len(ids) - start - 1) % 1024 + 1)
                want[r.doc_id, start, end - start, zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))] += 1
                start = end
        assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == want
        used = check_packing(rows, 1024)
        assert used <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def fewest(lengths, capacity):
    """Brute force: the fewest sequences for a handful of lengths."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= capacity:
                bins[k] += lengths[i]
                place(i + 1, bins)
                bins[k] -= lengths[i]
        place(i + 1, [*bins, lengths[i]])
    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(60))
def test_plan_is_near_the_fewest(seed):
    rng = random.Random(seed)
    capacity = 20
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
    rows = packing.plan(Counter(lengths), capacity)
    free = defaultdict(int)
    placed = Counter()
    for length, first, last, base, copies, _ in rows:
        for k in range(first, last + 1):
            free[base + (k - first) // copies] += length
            placed[length] += 1
    assert placed == Counter(lengths) and all(x <= capacity for x in free.values())
    assert len(free) <= fewest(lengths, capacity)


def test_empty_table(spark, odd_docs, tokenizer_dir):
    assert packing.pack_documents(odd_docs.limit(0), tokenizer_dir).count() == 0
