"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a``, ``b``) but the smallest of each.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of passes grows with the logarithm of the longest chain.  A node's
    smallest neighbour is an aggregate joined back, never a gathered list.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := state(edges)) != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(smallest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        larger = stage(larger, "links")
        low = smallest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
