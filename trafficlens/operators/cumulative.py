"""Running totals in a global order without a single-task window.

A window with no partition key sorts every row in one task. Instead the
ordering column is cut into quantile buckets (boundaries computed with
``approxQuantile``; only the boundaries reach the driver), bucket totals
are summed (one row per bucket, broadcast back), and each bucket computes
its own running sums in parallel, offset by the totals of the buckets
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], descending: bool = True,
                   buckets: int = 64, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over rows at or before each row in ``order_col`` order.

    ``order_col`` must be unique per row (aggregate by it first) and not NULL.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    v = F.col(order_col)
    # The bucket is the number of boundaries below the value: a sum of comparisons.
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + (v.cast("double") > F.lit(float(b))).cast("int")
    # Buckets in processing order: for a descending total, the highest values come first.
    step = (F.lit(len(bounds)) - bucket) if descending else bucket
    keyed = df.withColumn("_bucket", step)
    totals = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                         for c in value_cols])
    # One row per bucket (at most ``buckets``): a bounded broadcast.
    joined = keyed.join(F.broadcast(offsets), "_bucket")
    order = v.desc() if descending else v.asc()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in value_cols:
        joined = joined.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(within))
    return joined.drop("_bucket", *[f"_off_{c}" for c in value_cols])
