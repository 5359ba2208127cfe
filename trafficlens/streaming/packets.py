"""Packets read as a stream and counted per epoch, with late ones dropped row by row.

A watermark on a windowed aggregate drops late rows only once their epoch is
closed. Here each micro-batch compares its packets with the largest time of
the batches before it, leaves out those that lie more than ``lateness``
behind, and stores counts of the rest by epoch. When time has passed an
epoch's end by ``lateness``, no later packet can count in it: the counts of
all its batches are added up and handed on, once.

What a batch needs to know of earlier ones is a single row, stored under the
number of the batch before. A batch that is replayed after a restart finds
the same row and writes the same folders again, so nothing is lost or
repeated. A busy host costs one row per task, as counts are taken before
rows move, and open epochs are kept in files, not in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import interval_micros
from trafficlens.operators.filters import filter_service
from trafficlens.plans.alerts import ORIENTED, packet_stats

PROGRESS = "latest long, open array<struct<epoch: long, batches: array<long>>>"
STATS = "window_start timestamp, window_end timestamp, orientation string, host string, size long, n long, epoch long"


def closed_epochs(sink: Callable[[DataFrame, int], None], out_dir: str, lateness: str, *, port: int = config.SERVICE_PORT,
                  proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that counts packets and gives ``sink`` the counts of the epochs that a batch closes.

    ``sink`` gets a row per orientation, host, epoch and response size
    (NULL: packets whose size says nothing), as ``packet_stats`` makes them.
    """
    late, length = interval_micros(lateness), interval_micros(epoch)

    def progress(batch_id: int) -> str:
        return f"{out_dir}/progress/batch={batch_id}"

    def counts(batch_id: int) -> str:
        return f"{out_dir}/counts/batch={batch_id}"

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(PROGRESS).parquet(progress(batch_id - 1)).first() if batch_id else None
        latest = before.latest if before else None
        us = F.unix_micros("ts")
        rows = batch.where(us >= latest - late) if latest is not None else batch
        stats = packet_stats(filter_service(rows, port, proto), epoch=epoch)
        stats.withColumn("epoch", F.unix_micros("window_start")).write.mode("overwrite").parquet(counts(batch_id))
        # Every row advances time, of any service and also a dropped one. This reads nothing but the times.
        latest = max((t for t in (latest, batch.agg(F.max(us)).first()[0]) if t is not None), default=None)

        parts = {e.epoch: list(e.batches) for e in before.open} if before else {}
        for row in spark.read.schema("epoch long").parquet(counts(batch_id)).distinct().collect():
            parts.setdefault(row.epoch, []).append(batch_id)
        done = [e for e in parts if latest is not None and e + length <= latest - late]
        paths = sorted({counts(b) for e in done for b in parts[e]})
        closed = spark.read.schema(STATS).parquet(*paths) if paths else spark.createDataFrame([], STATS)
        closed = closed.where(F.col("epoch").isin(done))
        sink(closed.groupBy(*ORIENTED, "size").agg(F.sum("n").alias("n")), batch_id)
        still_open = [(e, batches) for e, batches in parts.items() if e not in done]
        spark.createDataFrame([(latest, still_open)], PROGRESS).coalesce(1).write.mode("overwrite").parquet(progress(batch_id))

    return take
