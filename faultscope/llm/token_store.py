"""Token ids in files of 64-bit words (Simple-8b).

A word's upper four bits select how many ids it holds and how wide they are;
each word takes as many ids as fit, so that frequent ids, which are small, take
little room.  A number wider than 60 bits is escaped: a word marked so has its
lower bits, the next number its upper ones.

A file is a row of blocks.  A block has whole documents: a head with the
number of words in each section, the sections with ids, lengths and offsets of
its documents, and their tokens.  All of it is made of such words, so no byte
that ends a word is below 16, and eight bytes below 16 can separate the blocks.
Any document can be read from its block by its offset, and a block decodes in a
few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents
from faultscope.llm.tokens import encoder, read_ranks
from faultscope.session import scratch_path

# Width of the numbers in a word by its selector, from 1 on; then the escape.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = len(WIDTHS) + 1
COUNTS = np.array([0, *(60 // w for w in WIDTHS), 1], np.uint8)
HEAD = 9                        # words: part, ids before, ids, documents, and the sections' sizes
SEPARATOR = "".join(map(chr, range(1, 9)))
BLOCK_IDS = 1 << 17             # a block ends with the document that reaches so many
BLOCKS_PER_FILE = 400
END_ID = 0
_LOW = np.uint64((1 << 60) - 1)


def pack_words(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit ``numbers`` as words, each with as many as fit."""
    numbers = np.asarray(numbers, np.uint64)
    wide = np.flatnonzero(numbers > _LOW)
    if len(wide):                                     # upper bits follow as a number of their own
        numbers = np.insert(numbers, wide + 1, numbers[wide] >> np.uint64(60))
        wide = wide + np.arange(len(wide))
    n = len(numbers)
    padded = np.concatenate([numbers, np.zeros(63, np.uint64)])
    width = np.ones(len(padded), np.uint8)            # the selector that each number needs
    for w in WIDTHS[:-1]:
        width += padded >= np.uint64(1 << w)
    widest = {1: width}                               # among so many numbers from each place on
    for count in (2, 4, 8, 16, 32):
        half = widest[count // 2]
        widest[count] = np.maximum(half[:-count // 2], half[count // 2:])
    selector = np.full(n, len(WIDTHS), np.uint8)
    for s in range(len(WIDTHS) - 1, 0, -1):           # ever narrower and more numbers
        count = 60 // WIDTHS[s - 1]
        part = 1 << count.bit_length() - 1
        np.copyto(selector, s, where=np.maximum(widest[part][:n], widest[part][count - part:count - part + n]) <= s)
    selector[wide] = ESCAPE                           # an escaped number stands alone, so no word may reach over it
    step, starts, at = COUNTS[selector].tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        width, count = (60, 1) if s == ESCAPE else (WIDTHS[s - 1], 60 // WIDTHS[s - 1])
        for k in range(count):
            words[own] |= (padded[starts[own] + k] & _LOW) << np.uint64(k * width)
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers in ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector].astype(np.int64)
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        width, count = (60, 1) if s == ESCAPE else (WIDTHS[s - 1], 60 // WIDTHS[s - 1])
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            out[starts[own] + k] = words[own] >> np.uint64(k * width) & mask
    escaped = starts[selector == ESCAPE]
    if len(escaped):
        out[escaped] |= out[escaped + 1] << np.uint64(60)
        out = np.delete(out, escaped + 1)
    return out[:n]


def _zigzag(ids: np.ndarray) -> np.ndarray:
    return ((ids << 1) ^ (ids >> 63)).view(np.uint64)


def _unzigzag(numbers: np.ndarray) -> np.ndarray:
    return (numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)


def write_block(doc_ids: list[int | None], tokens: list[np.ndarray], part: int, before: int) -> bytes:
    """A block of documents, the first of which has ``before`` ids ahead of it in its part."""
    lengths = np.array([len(t) for t in tokens], np.int64)
    sections = [pack_words(x) for x in (
        np.array([d is not None for d in doc_ids]), _zigzag(np.array([d or 0 for d in doc_ids], np.int64)),
        lengths, np.cumsum(lengths) - lengths, np.concatenate(tokens))]
    head = np.array([part, before, lengths.sum(), len(doc_ids), *map(len, sections)], np.uint64) | np.uint64(len(WIDTHS) << 60)
    return np.concatenate([head, *sections]).astype("<u8").tobytes()


def read_block(block: bytes) -> tuple[int, int, list[int | None], np.ndarray, np.ndarray, np.ndarray]:
    """Part, ids before the block, and the documents' ids, lengths, offsets and tokens."""
    words = np.frombuffer(block, "<u8")
    part, before, total, n, *sizes = (words[:HEAD] & _LOW).astype(np.int64).tolist()
    named, ids, lengths, offsets, tokens = np.split(words[HEAD:], np.cumsum(sizes)[:-1])
    lengths = unpack_words(lengths, n).astype(np.int64)
    ids = [int(d) if known else None for d, known in zip(_unzigzag(unpack_words(ids, n)), unpack_words(named, n), strict=True)]
    return (part, before, ids, lengths, unpack_words(offsets, n).astype(np.int64),
            unpack_words(tokens, total).astype("<u4"))


def _blocks(ranks: bytes, block_ids: int):
    """Encodes the documents of a sorted part into blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, tokens = [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([write_block(doc_ids, tokens, part, before)], pa.binary())], names=["block"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                tokens.append(np.append(encode(text.as_py() or ""), np.uint32(END_ID)))
                size += len(tokens[-1])
                if size >= block_ids:
                    yield block()
                    before, size, doc_ids, tokens = before + size, 0, [], []
        if doc_ids:
            yield block()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None, block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of each row of ``docs`` (doc_id, text), closed by
    ``END_ID``, to files at the new folder ``path``, in ascending order of doc_id.

    A null text is empty.  Rows without an id come first; rows that repeat one
    stand side by side.  Other columns are not read.
    """
    keys = [F.col("doc_id"), F.xxhash64("text")]         # the second deals out an id that many rows have
    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(_blocks(read_ranks(tokenizer_dir), block_ids), "block binary").select(F.col("block").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [np.frombuffer(x.as_py(), "<u8") & _LOW for x in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array([int(h[0]) for h in heads], pa.int32()),
                                          pa.array([int(h[2]) for h in heads], pa.int64())], names=["part", "n"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            part, before, ids, lengths, offsets, tokens = read_block(block.as_py())
            own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [
                None, pa.py_buffer(4 * np.append(offsets, len(tokens))), pa.py_buffer(tokens)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(before + offsets), pa.array(lengths), own],
                names=["doc_id", "part", "at", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``: doc_id, ``start``, the ids of all
    documents before it, ``n_tokens`` and ``ids``, little-endian 32-bit numbers."""
    blocks = spark.read.option("lineSep", SEPARATOR).schema("value string").text(path).select(F.col("value").cast("binary"))
    rows = blocks.mapInArrow(_documents, "doc_id bigint, part int, at bigint, n_tokens bigint, ids binary")
    heads = blocks.select(F.substring("value", 1, 8 * HEAD)).mapInArrow(_heads, "part int, n bigint")
    sizes = heads.groupBy("part").agg(F.sum("n").alias("n"))              # a row per writing task
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document, read back from its token files."""
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, root), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
