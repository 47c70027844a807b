"""Packing tokenised documents into training sequences of a fixed length.

Lengths decide everything, and there are at most ``capacity`` of them, so the
plan is made on the table of counts by length, whatever the corpus size.  Sets
that provably belong to some best packing are fixed first: a full piece alone,
and two pieces that fill a sequence exactly (whatever else shared a sequence
with either can take the place the other left).  The same holds for the piece
that no other piece fits beside, and for the piece beside which only one fits.
What remains is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents
from faultscope.llm.tokens import encoder, read_ranks
from faultscope.session import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
BUCKETS = 1024


def _pieces(ranks: bytes, capacity: int, with_ids: bool):
    """Cuts each document's ids, closed by ``END_ID``, into pieces; the first takes the odd length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            for row in range(0, len(batch), 256):
                rows = []
                part = batch[row:row + 256]
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(text or "").tobytes() + END_ID.to_bytes(4, "little")
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        end = start + ((total - start - 1) % capacity + 1)
                        own = ids[4 * start:4 * end]
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(own), *[own] * with_ids))
                        start, piece = end, piece + 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    return run


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of each row of ``docs`` (doc_id, text): place in the document,
    length and checksum, and with ``with_ids`` the ids themselves.

    Null and empty texts give one piece holding the end id.  Repeated rows and
    null ids are documents like any other; other columns are not read.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_pieces(ranks, capacity, with_ids), schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    A row (length, first, last, sequence, copies, offset) sends the pieces
    numbered first..last of that length, ``copies`` to a sequence, to
    consecutive sequences from ``sequence``, the first of each at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    sets: list[tuple[list[int], int]] = []            # lengths side by side, and how many such sequences

    def fix(chosen: list[int], times: int) -> None:
        sets.append((chosen, times))
        for n in chosen:
            left[n] -= times
            if not left[n]:
                del left[n]

    for n in sorted(left, reverse=True):              # exact fills
        other = capacity - n
        if n in left and (other == 0 or other in left):
            times = left[n] if other == 0 else left[n] // 2 if other == n else min(left[n], left[other])
            if times:
                fix([n] if other == 0 else [n, other], times)
    while left:                                       # at most one piece fits beside the longest
        lengths = sorted(left)
        longest, room = lengths[-1], capacity - lengths[-1]
        smallest = 2 * lengths[0] if left[lengths[0]] > 1 else sum(lengths[:2])
        at = bisect_left(lengths, room + 1) - 1
        if at < 0:
            fix([longest], left[longest])
        elif smallest > room and lengths[at] != longest:
            fix([longest, lengths[at]], min(left[longest], left[lengths[at]]))
        else:
            break

    open_sets: dict[int, list[tuple[list[int], int]]] = {}   # by free room
    rooms: list[int] = []
    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                chosen, times, room = [], count, capacity
            else:
                room = rooms[at]
                chosen, times = open_sets[room].pop()
                if not open_sets[room]:
                    del open_sets[room], rooms[at]
            copies = min(room // n, count)
            used = min(times, count // copies)
            for sort, number, free in ((chosen + [n] * copies, used, room - copies * n), (chosen, times - used, room)):
                if number and sort:
                    if free not in open_sets:
                        insort(rooms, free)
                        open_sets[free] = []
                    open_sets[free].append((sort, number))
            count -= used * copies
    sets += [x for room in open_sets.values() for x in room]

    rows, placed, sequence = [], dict.fromkeys(counts, 0), 0
    for chosen, times in sets:
        offset = 0
        for n in dict.fromkeys(chosen):
            copies = chosen.count(n)
            rows.append((n, placed[n], placed[n] + times * copies - 1, sequence, copies, offset))
            placed[n] += times * copies
            offset += copies * n
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (stored; doc_id, piece, length and others) with their sequence_id and offset.

    Pieces of one length are numbered in hashed buckets, so that a very common
    length is spread over many tasks.  An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
    by_bucket = bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = by_bucket.select("length", "bucket", (F.sum("n").over(
        W.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    # at most ``capacity`` rows, whatever the size of the corpus
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(plan(counts, capacity),
                                   "length bigint, first bigint, last bigint, base bigint, copies bigint, at bigint")
    number = F.row_number().over(W.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = (bucketed.withColumn("number", number).join(before, ["length", "bucket"])
                .withColumn("number", F.col("number") + F.col("before")))
    step = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(places), "length")   # a few rows per length
            .filter(F.col("number").between(F.col("first"), F.col("last")))
            .select(*pieces.columns,
                    (F.col("base") + F.floor(step / F.col("copies"))).alias("sequence_id"),
                    (F.col("at") + step % F.col("copies") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack(stored(token_pieces(docs, read_ranks(tokenizer_dir)), "pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing of all documents."""
    return pack_documents(documents(spark, root))
