"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

A line of any length goes when an earlier one has the same words.  Lines of
``MIN_WORDS`` or more also go when an earlier one is alike: one inserted,
deleted or replaced word turns one into the other.  Each emits a hash for every
way to leave out one word, marked with its role: lines that agree but for the
word at one place, and a shorter line that equals a longer one less a word, meet
under the same key.  Under a key only the earliest line of the other role
matters, so no pairs are listed.  The match is verified on the words themselves.

A line can only be alike to another if its first or its last half
equals that line's; lines for which neither does, nearly all of them, emit nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import words
from faultscope.llm.corpus import documents
from faultscope.session import stored

MIN_WORDS = 5             # shorter lines only match whole: one word is too much of them
SMALL_LINES = 1_000_000   # up to so many line numbers are broadcast
SAME_PLACE, LONGER, SHORTER = 0, 1, 2

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(n: int) -> np.ndarray:
    out = np.full(n + 1, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _lines(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, line number and word hashes of every line that has words."""
    for row, _, data, bounds in words.slices(texts):
        inside, starts = words.word_starts(data, bounds)
        hashes = words.hash_words(data, inside, starts)
        ends = np.flatnonzero(data == 10)
        line = np.searchsorted(ends, starts)
        owner = np.searchsorted(bounds, starts, "right") - 1
        before = np.searchsorted(ends, bounds)          # line ends before each text
        cuts = np.flatnonzero(np.diff(line, prepend=-1) | np.diff(owner, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(starts))):
            yield row + int(owner[a]), int(line[a] - before[owner[a]]), hashes[a:b]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _halves(prefix: np.ndarray, n: int) -> list[int]:
    """Keys of which lines one word apart share one: a half's hash under the longer one's length."""
    keys = []
    for longer in (n, n + 1):
        half = longer // 2
        start, end = prefix[half], (prefix[n] - prefix[n - (longer - half)]) * np.uint64(pow(_INVERSE, n - (longer - half), 1 << 64))
        keys += [start + np.uint64(4 * longer + 1), end + np.uint64(4 * longer + 3)]
    return _signed(words.mix(np.array(keys, np.uint64))).tolist()


def _prefixes(line: np.ndarray, powers: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * powers[:len(line)], dtype=np.uint64)])


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = _powers(1000)
    with np.errstate(over="ignore"):
        for batch in batches:
            rows = []
            for row, number, line in _lines(batch.column(2)):
                if len(line) >= len(powers):
                    powers = _powers(2 * len(line))
                prefix = _prefixes(line, powers)
                rows.append((row, number, prefix[-1], _halves(prefix, len(line)) if len(line) >= MIN_WORDS else []))
            if rows:
                row, number, whole, halves = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(_signed(words.mix(np.array(whole, np.uint64)))), pa.array(halves, pa.list_(pa.int64()))],
                    names=["doc_id", "text_id", "line_no", "line_id", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the wanted lines: each with one word left out, and whole."""
    powers = _powers(1000)
    with np.errstate(over="ignore"):
        for batch in batches:
            wanted = [set(x) for x in batch.column(1).to_pylist()]
            for row, number, line in _lines(batch.column(0)):
                if number not in wanted[row]:
                    continue
                n = len(line)
                if n >= len(powers):
                    powers = _powers(2 * n)
                prefix = _prefixes(line, powers)
                less = prefix[:-1] + (prefix[-1] - prefix[1:]) * np.uint64(_INVERSE)
                place = words.mix(less ^ words.mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(n)))
                whole = words.mix(prefix[-1:])
                keys = np.concatenate([place, words.mix(less), whole])
                roles = np.repeat([SAME_PLACE, LONGER, SHORTER], [n, n, 1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(whole)), pa.array([_signed(keys)], pa.list_(pa.int64())),
                     pa.array([roles], pa.list_(pa.int32())), pa.array([line.tobytes()], pa.binary())],
                    names=["line_id", "keys", "roles", "words"])


def _one_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines at most one word's edit away from the earlier line they met."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            n = len(x)
            start = int(np.argmin(np.append(x == y[:n], False)))
            keep.append(len(y) - n <= 1 and bool((x[start + (len(y) == n):] == y[start + 1:]).all()))
        yield pa.RecordBatch.from_arrays([batch.column(0)], names=["line_id"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove from ``docs`` (doc_id, text_id, text) as
    ``doc_id, text_id, dropped``, an array of line numbers from 0."""
    lines = stored(docs.select("doc_id", "text_id", "text").mapInArrow(
        _list_lines, "doc_id bigint, text_id bigint, line_no int, line_id bigint, halves array<bigint>"), "lines")
    place = F.struct("doc_id", "text_id", "line_no")
    firsts = lines.groupBy("line_id").agg(F.min(F.struct(place.alias("place"), "halves")).alias("f")).select(
        "line_id", F.col("f.place").alias("first"), "f.halves")
    firsts = stored(firsts, "firsts")
    halves = firsts.select("line_id", "first", F.explode("halves").alias("half"))
    met = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = stored(halves.join(met, "half").select("line_id", "first").distinct(), "wanted")
    by_text = wanted.groupBy("first.doc_id", "first.text_id").agg(F.collect_set("first.line_no").alias("wanted"))
    variants = stored(_with_lines(docs, by_text, "inner").select("text", "wanted").mapInArrow(
        _variants, "line_id bigint, keys array<bigint>, roles array<int>, words binary")
        .dropDuplicates(["line_id"]), "variants")

    entry = F.struct("first", "line_id")
    keyed = variants.join(wanted, "line_id").select(
        entry.alias("line"), F.explode(F.arrays_zip("keys", "roles")).alias("k")).select("line", "k.keys", "k.roles")
    earliest = keyed.groupBy("keys").agg(*[F.min(F.when(F.col("roles") == r, F.col("line"))).alias(f"r{r}")
                                           for r in (SAME_PLACE, LONGER, SHORTER)], F.count("*").alias("n")).where("n > 1")
    other = (F.when(F.col("roles") == SAME_PLACE, F.col(f"r{SAME_PLACE}"))
             .when(F.col("roles") == LONGER, F.col(f"r{SHORTER}")).otherwise(F.col(f"r{LONGER}")))
    matches = (keyed.join(earliest, "keys").select("line", other.alias("other")).where("other.first < line.first")
               .groupBy("line.line_id").agg(F.min("other").alias("other")).select("line_id", F.col("other.line_id").alias("earlier")))
    text = variants.select("line_id", "words")
    near = (matches.join(text, "line_id").join(text.select(F.col("line_id").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
            .select("line_id", "words", "earlier_words").mapInArrow(_one_apart, "line_id bigint").withColumn("near", F.lit(True)))
    return (lines.join(firsts.select("line_id", "first").join(near, "line_id", "left"), "line_id")
            .where(F.col("near").isNotNull() | (place != F.col("first")))
            .groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("dropped")))


def _with_lines(docs: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Joins line numbers to their documents, which stay in place while the numbers are few."""
    lines = stored(lines, "line-numbers")
    few = (lines.agg(F.sum(F.size(lines.columns[2]))).first()[0] or 0) <= SMALL_LINES
    lines = lines.withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"})
    return docs.join(F.broadcast(lines) if few else lines, docs["doc_id"].eqNullSafe(F.col("_doc_id")) &
                     (docs["text_id"] == F.col("_text_id")), how)


def _cleaned(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as a struct, the numbers of their repeated lines, and the text without these."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text", F.struct(*docs.columns).alias("row"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("dropped", k)), "\n")
    return _with_lines(rows, repeated_lines(rows), "left").select(
        "row", "dropped", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("left"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``text`` less its repeated
    lines, and with their number as ``n_dropped``.

    A line goes when an earlier one, by doc_id and then line, has the same
    words or, if both have five words or more, is one word's edit away; the
    corpus's first such line stays.  Blank lines, null and empty texts stay as
    they are.  A null id comes
    before all others; rows that repeat an id and text are one document.
    """
    return _cleaned(docs.select("doc_id", "text")).select(
        "row.doc_id", F.col("left").alias("text"), F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and only unrepeated lines; a document left without words goes."""
    return _cleaned(docs).where(F.col("dropped").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]")).select(
        *[F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that nearly repeat earlier ones."""
    return dedup_lines(documents(spark, root))
