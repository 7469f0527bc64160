"""Connected components of a large graph by star contraction.

Alternating "large" and "small" stars hang every node on the smallest node it knows.
Long chains shrink by a factor each time, so few rounds are needed, and each round is
an aggregation and a join on the edges: no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.corpus import materialise


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (u, v) to (u, v, low): the smallest neighbour of u, or u itself."""
    lowest = edges.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("low"))
    return (edges.join(lowest, F.col("u") == F.col("of"))
            .select("u", "v", F.least("u", "low").alias("low")))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Undirected ``links`` (a, b) of long ids to (node, root): each linked node and the
    smallest node it is connected with. Repeated links and self-links do no harm."""
    edges = materialise(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _hang(large)
        edges = materialise(small.filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                            .union(small.select("u", F.col("low").alias("v"))).filter("u != v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
