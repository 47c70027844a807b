"""Encoding and decoding with a word-end byte-pair vocabulary.

A word's ids are found without replaying its merges.  An Aho-Corasick pass
lists the vocabulary's tokens at every place of the word; the encoder takes
the longest one that may follow the token before it, and steps back where no
token fits.  Two tokens may stand side by side when the merges, in their
order, would not join across the border between them.  Every prefix of a word
has one such sequence, so the first one to reach the end is the exact result,
and a place that led nowhere is never tried twice.

Decoding cuts each token out of one string at the places an offset table gives.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents

REMEMBERED_WORDS = 500_000
_WORD_END = "</w>"
_CONTROLS = "\x1c\x1d\x1e\x1f"      # white space to Python, not to the vocabulary's patterns
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_ASCII_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")   # the vocabulary's own pattern


class PairEncoder:
    """Exact byte-pair ids of single words, and the text of ids."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self._rules = Tokenizer.from_str(spec)         # its normaliser and word patterns are used, not its encoder
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        joined = lambda a, b: a.removesuffix(_WORD_END) + b
        self._rank = {(vocab[a], vocab[b]): k for k, (a, b) in enumerate(merges)}
        self._parts = {vocab[joined(a, b)]: (k, vocab[a], vocab[b]) for k, (a, b) in enumerate(merges)}
        self._beside: dict[tuple[int, int], bool] = {}
        self._tokens = ahocorasick.Automaton()
        for text, i in vocab.items():
            if text not in self.special:
                text = text.removesuffix(_WORD_END) + "\n" * text.endswith(_WORD_END)   # a word's end as one letter
                self._tokens.add_word(text, (len(text), i))
        self._tokens.make_automaton()
        texts = {i: t for t, i in (vocab | self.special).items()}
        self._text = "".join(texts.get(i, "") for i in range(max(texts) + 1))
        self._offsets = [0]
        for i in range(max(texts) + 1):
            self._offsets.append(self._offsets[-1] + len(texts.get(i, "")))
        self._run = functools.lru_cache(REMEMBERED_WORDS)(self._encode_run)

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens apart.

        Undoes both tokens' merges, the latest first, and looks at each pair
        that stood at the border: it would have been joined if its merge comes
        before the merge that took either part away."""
        found = self._beside.get((left, right))
        if found is not None:
            return found
        a, b = left, right
        a_until = b_until = len(self._rank)
        apart = True
        while apart:
            rank = self._rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                apart = False
                break
            a_made, _, a_end = self._parts.get(a, (-1, 0, 0))
            b_made, b_start, _ = self._parts.get(b, (-1, 0, 0))
            if a_made == b_made == -1:
                break
            if a_made > b_made:
                a, a_until = a_end, a_made
            else:
                b, b_until = b_start, b_made
        self._beside[left, right] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word given in the vocabulary's letters."""
        word += "\n"
        at_place: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (length, token) in self._tokens.iter(word):
            at_place[end - length + 1].append((length, token))        # longer ones come later
        dead = bytearray(len(word) + 1)
        ids: list[int] = []
        places, choices = [0], [len(at_place[0])]
        while places[-1] < len(word):
            place = places[-1]
            choices[-1] -= 1
            if choices[-1] < 0:
                dead[place] = 1
                places.pop(), choices.pop(), ids.pop()
                continue
            length, token = at_place[place][choices[-1]]
            if not dead[place + length] and (not ids or self._may_follow(ids[-1], token)):
                ids.append(token)
                places.append(place + length)
                choices.append(len(at_place[place + length]) if place + length < len(word) else 0)
        return ids

    def _words(self, run: str) -> list[str]:
        """The words of a text without white space, in the vocabulary's letters."""
        if run.isascii() and run.isprintable():
            return _ASCII_WORDS.findall(run.lower())
        run = self._rules.normalizer.normalize_str(run)
        return [word for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(run)]

    def _encode_run(self, run: str) -> tuple[str, str]:
        """Ids and decoded text of a text without white space."""
        word = run.rstrip(".,;:!?*$#%&")
        if word != run and word[-1:].lower().isalpha():        # letters never join the punctuation after them
            (ids, text), (end, end_text) = self._run(word), self._run(run[len(word):])
            return f"{ids} {end}", f"{text} {end_text}"
        ids: list[int] = []
        for part in self._special.split(run) if "<|" in run else (run,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self._words(part):
                    ids += self.encode_word(word)
        return " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, separated by spaces as this vocabulary has no joining rule."""
        return " ".join([self._text[self._offsets[i]:self._offsets[i + 1]] for i in ids])

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a text as decimal numbers joined by spaces, and their decoded text."""
        if len(self._beside) > REMEMBERED_WORDS:
            self._beside.clear()
        runs = _SPACES.split(text) if any(c in text for c in _CONTROLS) else text.split()
        both = [self._run(run) for run in runs if run]
        return " ".join([x[0] for x in both]), " ".join([x[1] for x in both])


@functools.lru_cache(2)
def pair_encoder(spec: str) -> PairEncoder:
    return PairEncoder(spec)


def _encode(spec: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(spec)
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch[row:row + 256]
                both = [encoder.encode(x or "") for x in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array([x.count(" ") + bool(x) for x, _ in both], pa.int64()),
                           pa.array([sha(x) for x, _ in both]), pa.array([sha(x) for _, x in both])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array([list(map(int, x.split())) for x, _ in both], pa.list_(pa.int32())),
                                pa.array([x for _, x in both])]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Token count and digests of the ids and of their decoded text for each
    row of ``docs`` (doc_id, text); ``with_ids`` adds the ids and that text.

    A null or empty text has no tokens.  Repeated rows and null ids are encoded
    like any other; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encode(spec, with_ids), schema + ", ids array<int>, decoded string" * with_ids)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes all documents with the word-end vocabulary."""
    return encode_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
