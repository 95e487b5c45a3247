"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillage.llm.storage import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (longs ``a``, ``b``): the root is
    the smallest node reachable.

    Each round links every node to the smallest neighbour, first for larger
    neighbours, then for smaller ones, until all edges point at roots; that takes a
    number of rounds logarithmic in the graph.  Minima are pre-aggregated per task, so
    a node with very many links costs no more than others.  Every round is stored in the
    shared checkpoint folder."""

    def star(pairs: DataFrame) -> DataFrame:
        """Links (b, smallest b of a) for every pair (a, b)."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        return pairs.join(least, "a")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(current)
    while now != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (star(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                 .where("a != b").distinct())
        small = star(large)
        current = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .unionByName(small.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
