"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs each node's larger (or other) neighbours onto its smallest neighbour or itself."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.where("b > a") if larger else near
    joined = moved.join(least, "a")
    out = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with.

    ``edges`` has the bigint columns ``a`` and ``b``; direction, repeats and
    loops do not matter, and rows with a null are ignored. Returns ``node`` and
    ``component`` for every node with an edge to another node.

    Each turn re-hangs neighbours onto smaller nodes until only stars are left,
    which takes about the logarithm of the longest path. Edge tables stay
    distributed, and a turn never has more edges than nodes and earlier edges.
    Each step refers to its edges several times, so they are always written first.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = saved(edges, "edges"), None
    while True:
        edges = saved(_star(edges, larger=True), "components")
        edges = saved(_star(edges, larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
