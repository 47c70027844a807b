"""Connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.session import stored


def _star(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the least of each a's neighbours and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def component_links(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node that has an edge to another, where
    the component is its least node.

    Each round points every node's larger neighbours, then its smaller ones,
    at the least node around it, so that paths shrink to stars in few rounds
    while the number of edges does not grow.  A round's edges are written to
    the shared scratch folder: they are derived once, and losing an executor
    costs no more than the round at hand.
    """
    links = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = stored(_star(down).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the least node reachable from it (``node, component``)."""
    found = component_links(edges, src, dst)
    return (nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
