"""Quality rules as a ledger of failure bits.

Each document is measured once and every rule is evaluated once; the ledger
keeps the measurements and one bit per failed rule.  A policy is a set of
rules under a version name.  Applying a policy, or asking what a policy would
lose or gain without one of its rules, only combines bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.llm import words
from faultscope.llm.corpus import documents, free_name

# Rules in bit order: a document fails one when its condition holds.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "exclamations": "100 * n_exclamations > 50 * n_words",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "stutter": "100 * n_stutter > 30 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
}
BASE = ("few_words", "repeated_windows")
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "exclamations", "capitals", "stutter"),
    "v2": tuple(RULES),
}

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_exclamations", "n_capitals", "n_stutter")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _measure_slice(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of consecutive texts that need their bytes and words only."""
    n = len(bounds) - 1
    inside, starts = words.word_starts(data, bounds)
    hashes = words.hash_words(data, inside, starts)
    first = np.searchsorted(starts, bounds)           # words before each text bound
    owner = np.repeat(np.arange(n), np.diff(first))

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    runs = words.hash_runs(hashes, WINDOW)
    at = np.arange(len(runs))
    at = at[owner[at] == owner[at + WINDOW - 1]] if len(runs) else at
    keys = words.mix(runs[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = at[counts[which] > 1] if len(at) else at
    edges = np.bincount(repeated, minlength=len(hashes) + 1) - np.bincount(repeated + WINDOW, minlength=len(hashes) + 1)
    covered = np.cumsum(edges)[:len(hashes)] > 0
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "n_exclamations": per_text(data == ord("!")),
        "n_capitals": per_text((data >= 65) & (data <= 90)),
        "n_stutter": np.bincount(owner[stutter], minlength=n),
    }


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines holding a word, and those of them equal to an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(at: int, name: str):
    """Appends the measurements of the text column ``at`` to each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in words.slices(batch.column(at)):
                lines = np.array([_repeated_lines(x) for x in batch.column(at)[row:end].to_pylist()])
                found = _measure_slice(data, bounds) | {"n_lines": lines[:, 0], "n_dup_lines": lines[:, 1]}
                measures = pa.StructArray.from_arrays([pa.array(found[m].astype(np.int64)) for m in MEASURES], MEASURES)
                yield pa.RecordBatch.from_arrays([*batch[row:end].columns, measures], [*batch.schema.names, name])
    return run


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def _failures(measures: str) -> Column:
    """The failure bits of the rules over a column of measurements."""
    bits = F.lit(0)
    for k, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(re.sub(r"\b([a-z]\w+)", rf"`{measures}`.\1", rule)), 1 << k).otherwise(0))
    return bits


def measured(docs: DataFrame, name: str = "measures") -> DataFrame:
    """``docs`` with the measurements of its column ``text`` as a struct column."""
    schema = T.StructType(docs.schema.fields + [T.StructField(name, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))])
    return docs.mapInArrow(_measure(docs.columns.index("text"), name), schema)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the measurements and
    ``failures``, a bit per rule of ``RULES`` in order.

    A null or empty text has no words and so fails ``few_words``.  Repeated
    rows and null ids stay as they are; other columns are not read.
    """
    return (measured(docs.select("doc_id", "text"))
            .select("doc_id", "measures.*", _failures("measures").alias("failures")))


def fails(policy: str, failures: Column | None = None) -> Column:
    """Whether failure bits (a ledger's, unless given) break the policy version."""
    bits = F.col("failures") if failures is None else failures
    return bits.bitwiseAND(F.lit(_mask(POLICIES[policy]))) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it
    rejects, which the policy would keep without the rule."""
    rules, mask = POLICIES[policy], _mask(POLICIES[policy])
    under = F.col("failures").bitwiseAND(F.lit(mask))
    sums = [F.struct(F.lit(r).alias("rule"),
                     F.count_if(F.col("failures").bitwiseAND(F.lit(_mask((r,)))) != 0).alias("failed"),
                     F.count_if(under == _mask((r,))).alias("failed_alone")) for r in rules]
    return rows.agg(F.array(*sums).alias("s")).select(F.inline("s"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the base and the current policy's verdict."""
    return ledger(documents(spark, root)).select(
        "*", fails("base").alias("base_failed"), (~fails("v2")).alias("kept"))


def keep_good(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns."""
    name = free_name(docs, "measures")
    return measured(docs, name).filter(~fails(policy, _failures(name))).select(*docs.columns)
