"""Response-size statistics per host and epoch: histogram, top sizes and bands.

The histogram is a partial aggregate, so its output per host and epoch is
bounded by the number of distinct payload sizes (at most about 65 thousand
for IP packets) whatever the traffic volume. Ranking and band windows run
over that histogram, never over raw packets, which keeps a heavily attacked
server from turning into one huge sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import epoch_bounds
from trafficlens.operators.epochs import host_column

GROUP = ["window_start", "window_end", "host"]


def size_histogram(packets: DataFrame, key: str = "resp_h", epoch: str = config.EPOCH,
                   offset: str = config.EPOCH_OFFSET, time_col: str = "ts") -> DataFrame:
    """Packets per host, epoch and payload size (``size``, ``n``)."""
    host = host_column(key)
    start, end = epoch_bounds(time_col, epoch, offset)
    return (packets.filter(F.col(host).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(start.alias("window_start"), end.alias("window_end"), F.col(host).alias("host"),
                     F.col("payload_len").alias("size"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_sizes(histogram: DataFrame, k: int = config.TOP_SIZES, min_count: int | None = None,
              group: list[str] = GROUP) -> DataFrame:
    """The ``k`` most frequent sizes per host and epoch, ties to the smaller size.

    Adds ``rank`` (from 1) and, unless the input carries error bounds,
    ``epsilon`` (0: counts are exact). With
    ``min_count``, sizes below it are dropped before ranking; as ranking is
    by count, this keeps exactly the top-``k`` sizes that reach it while
    shuffling far fewer rows.
    """
    if min_count is not None:
        histogram = histogram.filter(F.col("n") >= F.lit(min_count))
    w = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("size").asc())
    ranked = histogram.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(k))
    if "epsilon" not in histogram.columns:
        ranked = ranked.withColumn("epsilon", F.lit(0).cast("long"))
    return ranked


def size_bands(histogram: DataFrame, deviation: int = config.SIZE_DEVIATION, group: list[str] = GROUP) -> DataFrame:
    """For each observed size ``s``: packets (``n``) and distinct sizes (``n_sizes``) in ``[s-d, s+d]``.

    A range frame over the size-sorted histogram of one host and epoch;
    the frame spans at most ``2d+1`` histogram rows.
    """
    w = Window.partitionBy(*group).orderBy(F.col("size")).rangeBetween(-deviation, deviation)
    return histogram.select(*group, "size",
                            F.sum("n").over(w).alias("n"),
                            F.count(F.lit(1)).over(w).alias("n_sizes"))


def best_band(bands: DataFrame, threshold: int = config.SIZE_THRESHOLD, group: list[str] = GROUP) -> DataFrame:
    """The fullest band with ``n >= threshold`` per host and epoch, ties to the smallest size."""
    best = F.max_by(F.struct("size", "n", "n_sizes"), F.struct(F.col("n"), -F.col("size")))
    return (bands.filter(F.col("n") >= F.lit(threshold))
            .groupBy(*group).agg(best.alias("b"))
            .select(*group, "b.size", "b.n", "b.n_sizes"))
