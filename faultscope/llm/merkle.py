"""A Merkle manifest of a document table: one root hash vouches for every row.

Each document is a leaf.  The leaves of a source, by doc_id, form a tree in
which every ``FAN`` consecutive nodes hash into one, up to the source's subroot;
the subroots, by source, form the tree above them up to the root.  Hashes are
lower-case hexadecimal SHA-256, taken over hexadecimal text.

The tree is stored as rows linked to their parents.  A recursive query then
climbs from the lowest nodes to the root, collecting siblings, and folds what a
document at hand hashes to into the root it implies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from faultscope.llm.corpus import in_order
from faultscope.session import stored

FAN = 16
DIGITS = 64                     # of a hash
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB = """
WITH RECURSIVE climb(start, fold, parent, slot, hash, siblings) MAX RECURSION LEVEL 1000 AS (
    SELECT start, fold, parent, slot, fold, siblings FROM {starts}
    UNION ALL
    SELECT start, fold, n.parent, n.slot,
           sha2(concat(left(children, {digits} * c.slot), c.hash, substr(children, {digits} * (c.slot + 1) + 1)), 256),
           concat(siblings, left(children, {digits} * c.slot), substr(children, {digits} * (c.slot + 1) + 1))
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT start, fold, hash AS folded_root, siblings FROM climb WHERE parent IS NULL
"""


class Manifest(NamedTuple):
    """``leaves``: doc_id, leaf, subroot, parent, slot (place among the parent's
    children).  ``nodes``: node, children (their hashes in a row), hash, parent,
    slot.  ``root``: None for an empty table."""
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_hash() -> Column:
    """The hash of a document: each field's length in bytes and value, ``-`` for null."""
    return F.sha2(F.concat(*map(_field, FIELDS)), 256)


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their number in their tree by ``keys``, and the tree's size."""
    rows = in_order(rows, keys, "leaves").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("low"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", "low", F.sum("n").over(W.partitionBy("tree")).alias("size"),
                         (F.sum("n").over(W.partitionBy("tree").orderBy("part")) - F.col("n")).alias("before"))
    return (rows.join(parts, ["tree", "part"])
            .withColumn("number", F.col("place") - F.col("low") + F.col("before")).drop("part", "place", "low", "before"))


def _node(level: int) -> Column:
    return F.struct("tree", F.lit(level).alias("level"), "number")


def _link(level: int) -> list[Column]:
    """Parent and slot of a node; none for the top of a tree."""
    inner = F.col("size") > 1
    parent = F.struct("tree", F.lit(level + 1).alias("level"), F.floor(F.col("number") / FAN).alias("number"))
    return [F.when(inner, parent).alias("parent"), F.when(inner, F.col("number") % FAN).cast("int").alias("slot")]


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, source, number, size, hash), lowest first."""
    size, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while size > 1:
        row = F.array_sort(F.collect_list(F.struct("number", "hash")))        # at most FAN
        nodes = stored(nodes.where("size > 1").groupBy("tree", F.floor(F.col("number") / FAN).alias("up")).agg(
            F.array_join(row["hash"], "").alias("children"), F.ceil(F.first("size") / FAN).alias("size"),
            F.first("source").alias("source"))
            .withColumnRenamed("up", "number").withColumn("hash", F.sha2("children", 256)), "level")
        levels.append(nodes)
        size = -(-size // FAN)
    return levels


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs`` (``FIELDS``; other columns are not read).

    Null ids and sources come first.  Repeated rows are leaves of their own;
    those of one id are ordered by their hashes.
    """
    leaves = docs.select("doc_id", "source", _field("source").alias("tree"), leaf_hash().alias("hash"))
    leaves = stored(_numbered(leaves, ["source", "doc_id", "hash"]), "leaves")
    levels = [leaves, *_grown(leaves)]
    tops = [x.where("size = 1").select("source", F.col("tree").alias("below"), "hash") for x in levels]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.union(top)
    subroots = stored(_numbered(subroots.withColumn("tree", F.lit("")), ["source"]), "subroots")
    upper = _grown(subroots)
    top = (upper or [subroots])[-1].where("size = 1").first()

    above = subroots.select(F.col("below").alias("tree"), F.col("hash").alias("subroot"), F.struct(*_link(0)).alias("above"))

    def linked(nodes: DataFrame, level: int) -> DataFrame:
        parent, slot = _link(level)
        return (nodes.withColumns({"node": _node(level), "parent": parent, "slot": slot}).join(above, "tree")
                .withColumns({k: F.coalesce(k, F.when(F.col("size") == 1, F.col("above")[k])) for k in ("parent", "slot")}))

    rows = [linked(x, k).select("node", "children", "hash", "parent", "slot") for k, x in enumerate(levels) if k]
    rows += [x.select(_node(k + 1).alias("node"), "children", "hash", *_link(k + 1)) for k, x in enumerate(upper)]
    documents = linked(leaves, 0).select("doc_id", F.col("hash").alias("leaf"), "subroot", "parent", "slot", "number")
    nodes = rows[0] if rows else documents.limit(0).select(
        F.col("parent").alias("node"), F.lit("").alias("children"), F.lit("").alias("hash"), "parent", "slot")
    for more in rows[1:]:
        nodes = nodes.union(more)
    return Manifest(stored(documents, "manifest-leaves"), stored(nodes, "manifest-nodes"), top and top["hash"])


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The root that each start implies, and the siblings on its way."""
    spark, limit = starts.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")                 # the query ends at the root, whatever the number of rows
    try:
        return stored(spark.sql(CLIMB, starts=starts, nodes=nodes, digits=DIGITS), "climb")
    finally:
        spark.conf.set(limit, before)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` as they are now: the ``leaf``, ``subroot`` and
    ``root`` on record under its doc_id, ``proof_sha256`` of the siblings from
    leaf to root, the ``folded_root`` that the row at hand implies with them,
    and whether it is ``verified``: equal to the root.

    Where an id was recorded more than once, its first leaf counts.  Rows
    under an id not on record have nulls and are not verified.
    """
    known = manifest.leaves.groupBy("doc_id").agg(
        F.min_by(F.struct("leaf", "subroot", "parent", "slot"), F.struct("subroot", "number")).alias("own"))
    now = docs.select(F.col("doc_id").alias("id"), leaf_hash().alias("now"))
    rows = now.join(known, F.col("id").eqNullSafe(F.col("doc_id")), "left").select("id", "now", "own.*")
    nodes = manifest.nodes.select(F.col("node").alias("start"), "children", F.col("hash").alias("original"))
    before = F.expr(f"left(children, {DIGITS} * slot)")
    after = F.expr(f"substr(children, {DIGITS} * (slot + 1) + 1)")
    rows = stored(rows.join(nodes, F.col("parent") == F.col("start"), "left").select(
        "id", "now", "leaf", "subroot", "start", F.concat(before, after).alias("beside"),
        F.sha2(F.concat(before, "now", after), 256).alias("fold")), "folded")

    # every lowest node climbs once with its siblings, and once more for each other hash folded into it
    lowest = rows.where("start is not null").select("start").distinct()
    starts = manifest.nodes.join(lowest, F.col("node") == F.col("start"))
    altered = (rows.join(nodes.select("start", "original"), "start").where("fold <> original").select("start", "fold").distinct()
               .join(manifest.nodes, F.col("node") == F.col("start")))
    starts = starts.select("start", F.col("hash").alias("fold"), "parent", "slot", F.lit("").alias("siblings")).union(
        altered.select("start", "fold", "parent", "slot", F.lit(None).cast("string")))
    ends = _climb(stored(starts, "starts"), manifest.nodes)

    root = F.lit(manifest.root).cast("string")
    folded = F.coalesce("folded_root", F.when(F.col("start").isNull() & F.col("leaf").isNotNull(), F.col("now")))
    proofs = ends.where("siblings is not null").select("start", "siblings")
    return (rows.join(ends.select("start", "fold", "folded_root"), ["start", "fold"], "left")
            .join(proofs, "start", "left")
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", F.when(F.col("leaf").isNotNull(), root).alias("root"),
                    F.when(F.col("leaf").isNotNull(), F.sha2(F.concat(
                        F.coalesce("beside", F.lit("")), F.coalesce("siblings", F.lit(""))), 256)).alias("proof_sha256"),
                    folded.alias("folded_root"), F.coalesce(folded == root, F.lit(False)).alias("verified")))
