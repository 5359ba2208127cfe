"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame, scope: Sequence[str], a: str, b: str) -> DataFrame:
    """The smallest member of the group of every linked value: the scope's columns, ``member`` and ``first``.

    ``links`` joins values of ``a`` and ``b`` within a scope, such as an
    epoch. Each round points all neighbours of a value to the smallest of
    them: first the larger ones, then the smaller ones and itself. Links stay
    at most as many as there were, groups become stars after a number of
    rounds that grows with the logarithm of their length, and no task sees a
    whole group. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    scope = list(scope)
    edges = links.where(F.col(a) != F.col(b)).select(
        *scope, F.greatest(a, b).alias("member"), F.least(a, b).alias("first")).distinct().checkpoint()

    def repoint(near: DataFrame, smaller: bool) -> DataFrame:
        # near: every value (member) with one neighbour (other) per row.
        least = near.groupBy(*scope, "member").agg(F.least(F.min("other"), F.col("member")).alias("least"))
        keep = F.col("other") < F.col("member") if smaller else F.col("other") > F.col("member")
        moved = near.where(keep).join(least, [*scope, "member"]).select(*scope, F.col("other").alias("member"), F.col("least").alias("first"))
        if smaller:
            moved = moved.union(least.select(*scope, "member", F.col("least").alias("first")))
        return moved.where(F.col("member") != F.col("first")).distinct()

    while True:
        one_way = edges.select(*scope, "member", F.col("first").alias("other"))
        both_ways = one_way.union(edges.select(*scope, F.col("first").alias("member"), F.col("member").alias("other")))
        large = repoint(both_ways, smaller=False).checkpoint()
        after = repoint(large.select(*scope, "member", F.col("first").alias("other")), smaller=True).checkpoint()
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.union(after.select(*scope, F.col("first").alias("member"), "first").distinct())
        edges = after
