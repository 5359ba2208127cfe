"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``).

    Every round points the neighbours of a node at the smallest node it
    knows, first the larger neighbours, then the smaller ones. The number of
    links never grows and the number of rounds grows with the logarithm of
    the longest path. Smallest neighbours are partial aggregates and the
    joins back are split where a hub is hot, so no node's neighbours meet in
    one task.
    """
    def point(edges: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.join(least, "a")
        if both_ways:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).distinct()

    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component_links")
    state = None
    while True:
        edges = store(point(point(edges, True), False), "component_links")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
