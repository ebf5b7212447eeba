"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of `edges` (`a, b`, of one comparable type).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Components become stars in a number of
    rounds that grows with the logarithm of their size. Each round is a table in the shared
    folder, so a lost executor costs one round at most. Returns `node, component`; nodes
    without an edge to another node are left out.
    """
    stars = saved(_ordered(edges), "edges")
    before = None
    while True:
        stars = saved(_smaller_to_least(_larger_to_least(stars)), "edges")
        # A sum over hashes of all edges tells whether a round changed any.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first."""
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(moved.union(least))
