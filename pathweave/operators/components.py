"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathweave.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Hangs every larger neighbor of a node on the smallest node next to it."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbors on the smallest of these."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node on an edge.

    Alternates the large-star and small-star steps, which shorten every path
    at each round: the number of rounds grows with the logarithm of the
    longest chain.  It ends when a round changes nothing, so there is no
    limit on chains.  Edges with a null end are ignored; the node type must be
    orderable.
    """
    loops = edges.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"))
    current = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current = cut_lineage(current)
    while True:
        following = cut_lineage(_small_star(_large_star(current)))
        # Both tables hold distinct edges, so equal counts and no new edge mean equality.
        if following.count() == current.count() and following.join(current, ["a", "b"], "left_anti").isEmpty():
            break
        current = following
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("component").alias("node")).union(loops).distinct().join(stars.select("node"), "node", "left_anti")
    return stars.union(roots.select("node", F.col("node").alias("component")))
