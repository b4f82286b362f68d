"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.tables import salted_left_join, save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connects every node's larger (or smaller) neighbours to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = salted_left_join(near.where("b > a") if larger else near, least, "a", F.col("b")).select("b", "low")
    if not larger:
        moved = moved.unionByName(least.select(F.col("a").alias("b"), "low"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the least node of its component) for every node of `edges` (a, b).

    Alternates connecting larger and smaller neighbours to the least node
    nearby until only stars are left.  The number of edges never grows, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        edges = save(_star(_star(edges, True), False), "edges")
        found = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if found == mark:
            break
        mark = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
