"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _hook(pairs: DataFrame) -> DataFrame:
    """For every ``u``, hang its neighbours and itself on its smallest neighbour."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return pairs.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the smallest node reachable.

    Alternates two rewrites that keep the components and shorten the paths:
    larger neighbours move to the smallest neighbour, then smaller ones do. It
    ends when every edge points at its root, after a number of passes that grows
    with the logarithm of the longest path. Self-loops and repeated edges are
    allowed; a node with only a self-loop is its own root. NULL ends are ignored.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        large = _hook(_both_ways(current)).where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        # Nodes that are the smallest of their neighbourhood keep their own row.
        large = large.unionByName(current.where("a = b")).distinct()
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        hooked = _hook(down)
        small = (
            hooked.select(F.col("v").alias("a"), F.col("low").alias("b"))
            .unionByName(hooked.select(F.col("u").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        current = stored(small, "edges")
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
