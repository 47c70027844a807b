"""Token ids by the byte-level vocabulary, for texts of any shape."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import numpy as np

# how the byte-level vocabulary splits a text, and its one special token
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# white space of this length is set apart, since the pattern backtracks through all of it
LONG_SPACE = 50_000
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary's rank file, from ``TOKENIZER_DIR`` unless a folder is given."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@functools.lru_cache(1)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """The function that gives a text's token ids as little-endian 32-bit numbers."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={SPECIAL: len(tokens)})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # all of it is one piece, but for the last character when something follows
            end = run.end() - (run.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      encoding._encode_single_piece(text[run.start():end])]
            at = end
        parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4", copy=False) if len(parts) > 1 else parts[0].astype("<u4", copy=False)
    return encode
