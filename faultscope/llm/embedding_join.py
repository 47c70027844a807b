"""Near-duplicate vectors by a pigeonhole over subspaces.

Unit vectors are rotated and cut into blocks of equal size.  Two vectors of
cosine c are at squared distance 2 - 2c, so in at least one block theirs is no
more than that block's share of it.  Each block is range-joined on its own:
vectors meet in slabs along the block's first axis, as wide as the block's
distance bound, and crowded slabs are split into pairs of chunks.  A pair found
in a block is verified by its cosine there and then, and counted only in the
first block whose budget it meets, so nothing but counts and a spanning forest
of the links leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.corpus import table
from faultscope.operators.graph import component_links
from faultscope.session import stored

MIN_COSINE = 0.93
BLOCKS = 4
CHUNK = 2000          # vectors of a chunk; a task compares two chunks
ROWS_AT_ONCE = 500


def _edges(size: int, blocks: int) -> list[int]:
    return [round(k * size / blocks) for k in range(blocks + 1)]


def _budgets(size: int, blocks: int, cosine: float) -> list[float]:
    """Squared distance allowed in each block, by its share of the dimensions;
    a hair more, as the blocks' distances are rounded."""
    total = 2 - 2 * cosine + 1e-9
    return [total * (b - a) / size for a, b in zip(_edges(size, blocks), _edges(size, blocks)[1:])]


def _rotate(blocks: int, cosine: float):
    """Unit vectors under a fixed random rotation, and their slab in each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            units, slabs = [], []
            for vector in vectors:
                size = len(vector)
                if size not in rotations:
                    rotations[size] = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
                vector = np.array(vector, float)
                vector /= np.abs(vector).max()
                unit = rotations[size] @ (vector / np.linalg.norm(vector))
                cut = min(blocks, size)
                units.append(unit.tobytes())
                slabs.append([math.floor(unit[a] / math.sqrt(b)) for a, b in
                              zip(_edges(size, cut), _budgets(size, cut, cosine))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(v) for v in vectors], pa.int32()),
                 pa.array(units, pa.binary()), pa.array(slabs, pa.list_(pa.int32()))],
                names=["vec_id", "label", "size", "unit", "slabs"])
    return run


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member linked to each of n items through the pairs (a, b)."""
    least = np.arange(n)
    while True:
        new = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _join_tile(blocks: int, cosine: float):
    """Links among the vectors of one tile: their number per vector, and its least linked member."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        size, block, first, second = (k.as_py() for k in key[1:3] + key[4:6])
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        home, chunk = rows["home"].to_numpy(), rows["chunk"].to_numpy()
        units = np.frombuffer(b"".join(rows["unit"].to_pylist()), float).reshape(-1, size)
        cut = min(blocks, size)
        edges, budgets = _edges(size, cut), _budgets(size, cut, cosine)
        own = np.ascontiguousarray(units[:, edges[block]:edges[block + 1]])
        norms = (own * own).sum(1)
        left, right = np.flatnonzero(chunk == first), np.flatnonzero(chunk == second)
        found = []
        for at in range(0, len(left), ROWS_AT_ONCE):
            part = left[at:at + ROWS_AT_ONCE]
            near = norms[part, None] + norms[right] - 2 * own[part] @ own[right].T <= budgets[block] + 1e-9
            near &= home[part, None] | home[right]          # others meet in their own slab
            if first == second:
                near &= part[:, None] < right
            a, b = np.nonzero(near)
            a, b = part[a], right[b]
            for k in range(0, len(a), 200_000):
                x, y = units[a[k:k + 200_000]], units[b[k:k + 200_000]]
                spread = (x - y) ** 2
                within = [np.ascontiguousarray(spread[:, edges[c]:edges[c + 1]]).sum(1) <= budgets[c] for c in range(block + 1)]
                ok = ((x * y).sum(1) >= cosine) & within[block]
                for earlier in within[:block]:
                    ok &= ~earlier
                found.append((a[k:k + 200_000][ok], b[k:k + 200_000][ok]))
        a = np.concatenate([x for x, _ in found]) if found else np.zeros(0, int)
        b = np.concatenate([y for _, y in found]) if found else np.zeros(0, int)
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "linked_to": ids[_forest(len(ids), a, b)[linked]],
                         "n_links": links[linked].astype(np.int64)})
    return run


def near_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, blocks: int = BLOCKS) -> DataFrame:
    """One row per id of ``vectors`` (vec_id, embedding, label): number of
    other vectors of its label at ``cosine`` or more, the least id reachable by
    such links, and whether the vector is that one (``kept``).

    Vectors that are null, empty, zero or hold a null or non-finite number, and
    those with a null label, link with nothing; nor do vectors of different
    sizes.  An id that occurs more than once stands for its least usable
    (label, embedding).  A null id has no links and no component.  Other
    columns are not read.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
              & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False)))
    ids = vectors.select(F.col("vec_id").cast("bigint"), F.when(usable, F.struct("label", "embedding")).alias("v"))
    ids = ids.groupBy("vec_id").agg(F.min("v").alias("v"))            # min passes over nulls
    units = stored(ids.where("v is not null").select("vec_id", "v.label", "v.embedding").mapInArrow(
        _rotate(blocks, cosine), f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, "
                                 "size int, unit binary, slabs array<int>"), "units")
    slabs = (units.select("*", F.posexplode("slabs").alias("block", "own"))
             .select("vec_id", "label", "size", "unit", "block", "own", F.explode(F.array("own", F.col("own") - 1)).alias("slab")))
    key = ["label", "size", "block", "slab"]
    chunks = slabs.groupBy(*key).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    tiles = (slabs.join(chunks, key)
             .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select(*key, "vec_id", "unit", "chunk", (F.col("own") == F.col("slab")).alias("home"),
                     F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")))
    links = stored(tiles.groupBy(*key, "first", "second").applyInArrow(
        _join_tile(blocks, cosine), "vec_id bigint, linked_to bigint, n_links bigint"), "links")
    components = component_links(links, "vec_id", "linked_to")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (ids.select("vec_id").join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label."""
    return near_vectors(table(spark, root, "embeddings"))
