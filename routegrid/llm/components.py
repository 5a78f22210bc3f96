"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to its smallest one."""
    both = edges.select("a", "b")
    if larger:
        both = both.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.join(lowest, "a")
    if larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(lowest.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge, with the smallest node as root.

    ``edges`` has two columns of whole numbers. Every round hangs neighbours on
    the smallest node in sight, until each component is one star; the number of
    rounds grows with the logarithm of the longest path. Rounds are checkpointed.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        edges = _stars(_stars(edges, True).distinct(), False).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
