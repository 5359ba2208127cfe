"""Per-host counts over tumbling epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import epoch_bounds

ORIENTATIONS = {"destination": "resp_h", "origin": "orig_h"}


def host_column(orientation_or_key: str) -> str:
    """The host column of an orientation (``destination``/``origin``) or a column name."""
    return ORIENTATIONS.get(orientation_or_key, orientation_or_key)


def with_epoch(df: DataFrame, time_col: str, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET) -> DataFrame:
    """Add ``window_start``/``window_end`` of the epoch containing ``time_col``."""
    start, end = epoch_bounds(time_col, epoch, offset)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def oriented(df: DataFrame, orientations=("destination", "origin")) -> Column:
    """An array of (orientation, host) pairs, to count each row once per orientation."""
    return F.array(*[
        F.struct(F.lit(o).alias("orientation"), F.col(ORIENTATIONS[o]).alias("host")) for o in orientations
    ])


def epoch_counts(df: DataFrame, key: str = "resp_h", time_col: str = "end_ts", epoch: str = config.EPOCH,
                 offset: str = config.EPOCH_OFFSET) -> DataFrame:
    """Rows per host and epoch; idle hosts give no row.

    Rows with a NULL host or time are ignored. The count is a partial
    (map-side) aggregate, so a host holding a large share of all rows
    costs one shuffled row per map task, not one per input row.
    """
    host = host_column(key)
    start, end = epoch_bounds(time_col, epoch, offset)
    return (df.filter(F.col(host).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(start.alias("window_start"), end.alias("window_end"), F.col(host).alias("host"))
            .agg(F.count(F.lit(1)).alias("n")))
