"""Word hashing over whole Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and the
controls 9 to 13).  The helpers work on the UTF-8 buffer of a column, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 512 << 10         # hashing takes some fifty times this in memory


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: near-equal inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes (a longer
    text stands alone).  Yields first row, end row, bytes and text bounds;
    a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes lie in words, and where each word begins; words end at text bounds."""
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    return inside, np.flatnonzero(starts)


def hash_words(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    letters = mix((data[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)) * _STEP)
    return mix(np.add.reduceat(letters, first))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _STEP + words[k:k + n]
    return mix(out)
