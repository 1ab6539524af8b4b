"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kraal.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and loops do not matter, and
    rows with a null end are ignored. Returns ``node`` and ``root``. Alternates two star steps: link
    every larger neighbour to a node's smallest neighbour, then link its smaller ones there, until
    nothing changes. Both steps only take minima and joins, so a node with very many neighbours
    never gathers them, and the number of rounds grows with the logarithm of the longest chain.
    """
    stars = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    seen = None
    while (now := _digest(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        floor = down.groupBy("a").agg(F.min("b").alias("low"))
        small = (down.join(floor, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(floor.select("a", F.col("low").alias("b"))))
        stars = stored(small.where("a <> b").distinct(), "components")
    leaves = stars.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
    return leaves.unionByName(leaves.select(F.col("root").alias("node"), "root").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges; equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
