"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

If two sets of n tokens or so share enough of them, then under any order of all
tokens they share one of their first n - ceil(0.8 n) + 1.  Three orders are used:

1. by frequency, rare tokens first, which yields the candidates.  Tokens found
   in one set only fill the front of most documents' order, so these drop out
   at once; a passage that many documents share comes last and links nothing;
2. by ascending and
3. by descending hash; a candidate pair must also meet under both before its
   shingles are compared in full.

A group of copies costs one node.  Near copies are first compared with the text
at their centre.  Those still apart are dealt into cells such that all holders
of a token meet in one, and compared there, chunk by chunk inside tasks; only
links that join groups leave a task, so no list of pairs is ever made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import words
from faultscope.llm.corpus import documents
from faultscope.operators.graph import component_links
from faultscope.session import stored

SHINGLE = 5
PERCENT = 80
BUCKET_TOKENS = 750_000         # tokens that one task counts
COMMON_SHARE = 200              # a token in one of so many sets comes last in the order
CHUNK_TOKENS = 400_000          # tokens in a chunk of sets; a task compares two chunks
SAMPLE_BYTES = 2 << 20          # of texts in which a token common in the corpus shows
SMALL_ROWS = 1_000_000          # tables of ids up to this size are broadcast


def _front(n):
    """Tokens of n of which similar sets share one, under any order."""
    return n - (PERCENT * n + 99) // 100 + 1


def _shingle_sets(texts: pa.Array, size: int = words.SLICE_BYTES) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and the sorted distinct shingles of each text, slice by slice."""
    for row, _, data, bounds in words.slices(texts, size):
        data = words.LOWER[data]
        inside, starts = words.word_starts(data, bounds)
        hashes = words.hash_words(data, inside, starts)
        runs = words.hash_runs(hashes, SHINGLE)
        first = np.searchsorted(starts, bounds)
        yield row, [np.unique(runs[a:b - SHINGLE + 1]) if b - a >= SHINGLE else words.hash_runs(hashes[a:b], max(1, b - a))
                    for a, b in zip(first, first[1:])]


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set id and size per document; on a slice's first row also its frequent tokens."""
    for batch in batches:
        for row, sets in _shingle_sets(batch.column(1), SAMPLE_BYTES):
            distinct = {_set_id(s): s for s in sets}
            tokens, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = counts >= max(4, len(distinct) // (2 * COMMON_SHARE))
            frequent = [list(zip(tokens[often].view(np.int64).tolist(), counts[often].tolist()))] + [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(sets)], pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([x and [{"token": t, "n": n} for t, n in x] for x in frequent],
                          pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))],
                names=["doc_id", "set_id", "n", "frequent"])


def _deal(common: np.ndarray, buckets: int):
    """The other tokens of each set, packed by bucket: 32 bits a token, with its set's id once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _shingle_sets(batch.column(1)):
                distinct = {_set_id(s): s for s in sets}
                ids = np.array(list(distinct), np.int64)
                tokens = np.concatenate(list(distinct.values()))
                owner = np.repeat(np.arange(len(ids)), [len(s) for s in distinct.values()])
                other = ~np.isin(tokens, common)
                tokens, owner = tokens[other], owner[other]
                bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                tokens, owner, bucket = tokens[order].astype(np.uint32), owner[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else [0]
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    own = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    sizes = np.diff(own, append=b - a).astype(np.uint32)
                    rows.append((int(bucket[a]), ids[owner[a:b][own]].tobytes(), sizes.tobytes(), tokens[a:b].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])],
                        names=["bucket", "ids", "sizes", "tokens"])
    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all values of a binary column, read in place."""
    parts = [np.zeros(0, kind)]
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
        if bounds[1] > bounds[0]:
            parts.append(np.frombuffer(data, np.uint8)[bounds[0]:bounds[1]].view(kind))
    return np.concatenate(parts)


def _count(rows: pa.Table) -> pa.Table:
    """The tokens of a bucket that more than one set holds, per set, with the number of sets."""
    tokens = _joined(rows["tokens"], np.uint32)
    owner = np.repeat(_joined(rows["ids"], np.int64), _joined(rows["sizes"], np.uint32))
    order = np.lexsort((owner, tokens))
    tokens, owner = tokens[order], owner[order]
    once = np.ones(len(tokens), bool)
    once[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])      # copies in several places
    tokens, owner = tokens[once], owner[once]
    first = np.flatnonzero(np.diff(tokens.astype(np.int64), prepend=-1))
    counts = np.repeat(np.diff(first, append=len(tokens)), np.diff(first, append=len(tokens)))
    shared = counts > 1
    high = np.int64(rows["bucket"][0].as_py()) << 32
    return pa.table({"set_id": owner[shared], "token": tokens[shared].astype(np.int64) | high,
                     "sets": counts[shared].astype(np.int64)})


def _common_part(common: np.ndarray):
    """Per set the number of its common tokens, and those that lie in its front all the same."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _shingle_sets(batch.column(1)):
                rows = []
                for s in sets:
                    own = s[np.isin(s, common)]
                    if len(own):
                        front = max(0, len(own) - (len(s) - _front(len(s))))
                        rows.append((_set_id(s), len(own), own[:front].view(np.int64).tolist()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int64(), pa.list_(pa.int64())])],
                        names=["set_id", "n_common", "common"])
    return run


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in _shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "tokens"])


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) and len(b) else 0


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that meet under the hash orders and are similar indeed."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            m, n = len(x), len(y)
            meet = 100 * min(m, n) >= PERCENT * max(m, n) and _shared(x[:_front(m)], y[:_front(n)]) and _shared(
                x[m - _front(m):], y[n - _front(n):])
            both = _shared(x, y) if meet else 0
            keep.append(bool(meet) and 100 * both >= PERCENT * (m + n - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _by_id(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """An inner join that leaves ``rows`` in place while the table of ids is small."""
    return rows.join(F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids, on)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similar ones of ``pairs`` (a, b), from ``sets`` (set_id, tokens)."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    return (_by_id(side("a"), pairs, "a").join(side("b"), "b").select("a", "b", "a_tokens", "b_tokens")
            .mapInArrow(_similar, "a bigint, b bigint"))


def _centres(postings: DataFrame) -> DataFrame:
    """For each set the one that most of its tokens lead to (``set_id, centre``).

    A token leads to the holder with the smallest share of tokens of its own,
    which in a group of edited copies is the text closest to them all."""
    best = postings.groupBy("token").agg(F.min(F.struct("own", "set_id")).alias("best"))
    return (postings.join(best, "token").groupBy("set_id", F.col("best.set_id").alias("centre")).count()
            .groupBy("set_id").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")))


class _Fronts:
    """The tokens that each set of a tile has at the front of one order."""

    def __init__(self, tokens: list[np.ndarray]):
        sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(sizes) - sizes
        self.codes = np.unique(np.concatenate(tokens), return_inverse=True)[1]
        self.ends = self.starts + sizes
        self.held = np.zeros(len(self.codes) + 1, np.int32)

    def shared(self, k: int, others: np.ndarray) -> np.ndarray:
        """How many of its tokens set ``k`` shares with each of ``others``."""
        own = self.codes[self.starts[k]:self.ends[k]]
        self.held[own] = 1
        sizes = self.ends[others] - self.starts[others]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - first, sizes)
        found = np.add.reduceat(self.held[self.codes[at]], first)
        self.held[own] = 0
        return found


def _link_tile(key: tuple, rows: pa.Table) -> pa.Table:
    """Links that join the groups of sets in a tile of two chunks.  Sets are compared
    in full only where they share a front token under all three orders."""
    ids, group, chunk = (rows[c].to_numpy() for c in ("set_id", "group", "chunk"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["tokens"]]
    sizes = np.array([len(x) for x in sets])
    orders = [_Fronts([np.array(x.as_py(), np.int64) for x in rows["front"]]),
              _Fronts([x[:_front(len(x))] for x in sets]), _Fronts([x[len(x) - _front(len(x)):] for x in sets])]
    whole = _Fronts(sets)
    names, group, counts = np.unique(group, return_inverse=True, return_counts=True)
    a, b = [], []
    # the largest group's members need not be compared with each other
    for k in np.flatnonzero(group != counts.argmax()):
        near = 100 * np.minimum(sizes, sizes[k]) >= PERCENT * np.maximum(sizes, sizes[k])
        others = np.flatnonzero(near & (group != group[k]) & ((chunk != chunk[k]) | (key[1] == key[2])))
        for order in orders:
            if len(others):
                others = others[order.shared(k, others) > 0]
        if len(others):
            both = whole.shared(k, others)
            others = others[100 * both >= PERCENT * (sizes[others] + sizes[k] - both)]
        joined, first = np.unique(group[others], return_index=True)
        a += [ids[k]] * len(first)
        b += ids[others[first]].tolist()
        group[np.isin(group, joined)] = group[k]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _within_cells(apart: DataFrame, centres: DataFrame, tokens: DataFrame) -> DataFrame:
    """Links between sets of different groups that share a token of ``apart``.

    A token's holders meet in the cell of the centre that most sets have among
    theirs, so the tokens of a large group lead to one cell or few."""
    sizes = centres.groupBy("centre").agg(F.count("*").alias("sets"))
    homes = centres.join(sizes, "centre").select("set_id", F.struct("sets", "centre").alias("home"))
    cells = apart.join(homes, "set_id").groupBy("token").agg(F.max("home")["centre"].alias("cell"))
    members = stored(apart.join(cells, "token").groupBy("cell", "set_id", "group").agg(
        F.first("n").alias("n"), F.collect_list("token").alias("front")), "cells")
    chunks = members.groupBy("cell").agg(F.ceil(F.sum("n") / CHUNK_TOKENS).cast("int").alias("chunks"))
    tiles = (members.join(chunks, "cell").withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("set_id", "group", "front", "cell", "chunk", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high")))
    return tiles.join(tokens, "set_id").groupBy("cell", "low", "high").applyInArrow(_link_tile, "a bigint, b bigint")


def _apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of tokens that still occur in more than one group."""
    rows = (postings.drop("group").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("token", "set_id", "n", "own", F.coalesce("component", "set_id").alias("group")))
    mixed = rows.groupBy("token").agg(F.min("group").alias("l"), F.max("group").alias("h")).where("l < h").select("token")
    return stored(rows.join(mixed, "token"), "apart")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_shingles``, the size of
    its set of five-word shingles in lower case, and ``component_id``, the
    least doc_id reachable by links between sets of similarity 0.8 or more.

    A shorter text has one shingle of all its words.  Texts without words, and
    null ones, have none and link with nothing.  Rows with a null id are sized
    but take no part.  Rows that repeat an id are separate documents.  Sets are
    known by a 64-bit digest.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    rows = stored(texts.mapInArrow(
        _describe, "doc_id bigint, set_id bigint, n bigint, frequent array<struct<token:bigint,n:bigint>>"), "sets")
    named = texts.where("doc_id is not null")
    sets = stored(rows.where("doc_id is not null and n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "distinct-sets")
    total = sets.agg(F.count("*").alias("sets"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    # at most COMMON_SHARE times the mean size of a set, whatever the number of documents
    common = np.sort(np.array([r.token for r in rows.select(F.inline("frequent")).groupBy("token").agg(F.sum("n").alias("n"))
                               .where(F.col("n") >= max(1000, total.sets // COMMON_SHARE)).select("token").collect()],
                              np.int64).view(np.uint64))
    buckets = total.tokens // BUCKET_TOKENS + 1

    shared = (named.mapInArrow(_deal(common, buckets), "bucket int, ids binary, sizes binary, tokens binary")
              .repartition(buckets, "bucket").groupBy("bucket")
              .applyInArrow(_count, "set_id bigint, token bigint, sets bigint")
              .groupBy("set_id").agg(F.collect_list(F.struct("sets", "token")).alias("shared")))
    usual = named.mapInArrow(_common_part(common), "set_id bigint, n_common bigint, common array<bigint>").dropDuplicates(["set_id"])
    alone = F.col("n") - F.coalesce("n_common", F.lit(0)) - F.coalesce(F.size("shared"), F.lit(0))
    front = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - alone
    none = F.array().cast("array<bigint>")
    fronts = (sets.join(shared, "set_id", "left").join(usual, "set_id", "left")
              .select("set_id", "n", (alone / F.col("n")).alias("own"), F.when(front > 0, F.concat(
                  F.coalesce(F.slice(F.sort_array("shared"), F.lit(1), F.greatest(front, F.lit(0)).cast("int"))["token"], none),
                  F.coalesce("common", none))).alias("front")).where(F.size("front") > 0))
    postings = stored(fronts.select("set_id", "n", "own", F.explode("front").alias("token")), "postings")
    met = postings.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    apart = stored(postings.join(met, "token").select("token", "set_id", "n", "own", F.col("set_id").alias("group")), "met")
    wanted = apart.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id").select("doc_id").distinct()
    tokens = stored(_by_id(named, wanted, "doc_id").select("doc_id", "text").mapInArrow(
        _tokens, "set_id bigint, tokens binary").dropDuplicates(["set_id"]), "tokens")

    # first each set with its centre, then what is still apart cell by cell
    centres = stored(_centres(apart), "centres")
    stars = centres.where("set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))
    links = stored(_verified(stars, tokens), "links")
    apart = _apart(apart, component_links(links, "a", "b"))
    links = links.union(stored(_within_cells(apart, centres, tokens), "links"))
    groups = component_links(links, "a", "b")

    ids = (sets.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
           .select("set_id", F.coalesce("component", "set_id").alias("group"), "doc_id"))
    least = ids.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(least, "group").select("set_id", "component_id")
    return rows.join(ids, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return similar_documents(documents(spark, root))
