"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import settle


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is linked with over any number of steps.

    ``links`` has two columns of one type; nodes without links don't appear.
    Nodes are tied to ever lesser neighbours until each is tied to its root, in
    a number of steps that grows with the logarithm of the longest path. Minima
    are taken before rows are shuffled, and joins on them can split a node with
    very many links.
    """
    a, b = links.columns
    edges = settle(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    before, now = None, _state(edges)
    while now != before:
        # Tie the greater neighbours of each node to its least neighbour.
        both = edges.union(edges.select("b", "a"))
        least = settle(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        edges = settle(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Tie each node and its lesser neighbours to the least of them.
        least = settle(edges.groupBy("a").agg(F.min("b").alias("m")))
        tied = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settle(tied.union(least.select("a", "m")).distinct())
        before, now = now, _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
