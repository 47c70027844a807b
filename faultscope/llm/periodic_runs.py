"""Passages that go in circles: stretches of words repeating with a fixed period.

A run is a longest stretch in which words one period apart are identical, at
least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long.  Runs are found by
sparse diagonals: going through the words, each earlier occurrence of what
stands there extends the match at its distance (the lag), and a match that no
word extends any more has ended and gives its run at once.

A frequent word has too many earlier occurrences to follow, so they are looked
up as phrases of 1, 2, 4, ... words.  Inside a run, the latest earlier occurrence
of a phrase at least as long as the period lies exactly one period back, so each
phrase length needs to follow one occurrence, and only lags above half of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm import words

MIN_WORDS = 6
MIN_PERIODS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _earlier(phrases: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the places ``at`` whose phrase stands elsewhere too, in order,
    and the distance of its latest earlier occurrence (0 for the first)."""
    order = np.argsort(phrases[at])
    same = np.diff(phrases[at][order]) == 0
    again = at[order[np.append(same, False) | np.append(False, same)]]
    again = again[np.lexsort((again, phrases[again]))]
    lag = np.diff(again, prepend=again[:1])
    lag[1:][phrases[again[1:]] != phrases[again[:-1]]] = 0
    back = np.argsort(again)
    return again[back], lag[back]


def _matches(hashes: np.ndarray, owner: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Rows (place, lag, phrase length) by place: phrases repeating one lag
    later.  ``left`` counts the words from each place to the end of its text."""
    phrases = words.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at, size, found = np.arange(len(hashes)), 1, []
    while len(at):
        again, lag = _earlier(phrases, at)
        near = (lag > size // 2) & (lag <= size)
        found.append(np.stack([again[near], lag[near], np.full(near.sum(), size)], 1))
        at = again[left[again] >= 2 * size]           # only what repeats can do so within a longer phrase
        longer = phrases.copy()
        longer[at] = words.mix(phrases[at] * np.uint64(3) + phrases[at + size])
        phrases, size = longer, 2 * size
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def find_runs(matches: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) from matches (place, lag, phrase length) in
    order of place, each as soon as its diagonal ends."""
    active: dict[int, tuple[int, int, int]] = {}       # lag: first and latest place, phrase length

    def ended(lag: int) -> Iterator[tuple[int, int, int]]:
        first, last, size = active.pop(lag)
        length = last - first + size + lag
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            yield first - lag, length, lag

    for place, lag, size in matches:
        for other in [x for x, (_, last, _) in active.items() if last < place - 1]:
            yield from ended(other)
        active[lag] = (active[lag][0] if lag in active else place, place, size)
    for lag in list(active):
        yield from ended(lag)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in words.slices(batch.column(1)):
            inside, starts = words.word_starts(data, bounds)
            hashes = words.hash_words(data, inside, starts)
            first = np.searchsorted(starts, bounds)            # words before each text bound
            owner = np.repeat(np.arange(end - row), np.diff(first))
            matches = _matches(hashes, owner, first[1:][owner] - np.arange(len(owner)))
            runs = np.array(sorted(find_runs(matches.tolist()), key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)

            # a word goes if a run holds it after that run's first period
            edges = (np.bincount(runs[:, 0] + runs[:, 2], minlength=len(starts) + 1)
                     - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(starts) + 1))
            kept = np.cumsum(edges)[:len(starts)] == 0
            taken = np.zeros(len(data), bool)
            at = np.flatnonzero(inside)
            taken[at] = kept[np.searchsorted(starts, at, "right") - 1]
            later = starts[kept & (np.arange(len(starts)) > first[:-1][owner])] - 1    # the white space before a word
            taken[later] = True                        # a text's first word is never dropped
            data = data.copy()
            data[later] = ord(" ")
            text_ends = np.concatenate([[0], np.cumsum(taken)])[bounds]
            collapsed = pa.LargeStringArray.from_buffers(
                end - row, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())

            text = owner[runs[:, 0]]
            columns = [runs[:, 0] - first[text], runs[:, 1], runs[:, 2]]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(end - row + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:end], pa.array(np.diff(first), pa.int64()), lists, collapsed],
                names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_words``; ``runs``, each
    with its first word's number, length and period in words, by start and
    period; and ``collapsed``, the words joined by one space, each run cut down
    to its first period.

    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows and null ids stay as they are; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _scan, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
               "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the run with most periods (ties:
    the first, then the shortest period; nulls without runs), and digests of
    all runs and of the collapsed text."""
    # equal fractions of word counts give equal doubles, different ones different doubles
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length"))))
    line = lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n"))
    return (periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.before")).alias("start"), "most.length",
        (-F.col("most.shorter")).alias("period"),
        F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
