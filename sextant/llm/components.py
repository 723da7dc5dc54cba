"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.corpus import settled


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    others = edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(least.select("a", F.col("root").alias("b")))


def component_roots(edges: DataFrame) -> DataFrame:
    """For edges (a, b): every node but the smallest of its component, with that one: node, root.

    Alternating large and small stars need a number of rounds that grows with
    the logarithm of the graph, whatever its diameter. Nodes are numbers.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now, before = settled(ends.distinct(), "components"), None
    while (state := now.agg(mark).first()) != before:
        before = state
        now = settled(_small_star(_large_star(now)).distinct(), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
