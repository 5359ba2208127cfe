"""Continuous ingestion of connection logs into the day-partitioned connections table.

Each micro-batch is merged by ``uid`` (see :func:`trafficlens.sources.ingest.merge_conn_log`):
rows whose ``uid`` is already in the table are dropped, however far apart
the copies arrive, and no row is ever dropped for lateness. The merge is
idempotent, so a micro-batch replayed after a restart changes nothing, and
the checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trafficlens.session import run_dir
from trafficlens.sources.ingest import CONN_TABLE_COLUMNS, merge_conn_log
from trafficlens.sources.tables import CONN_LOG, stream_glob, table_path


def start_conn_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Start streaming ``source`` (a folder or glob of conn_log Parquet files) into ``table``."""
    reader = spark.readStream.schema(CONN_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_conn_log(batch, table)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_ingest_conn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream conn_log into a connections table, dropping repeated deliveries."""
    base = run_dir(spark, "stream_ingest_conn_log")
    q = start_conn_ingest(spark, stream_glob(table_path(data_dir, "conn_log")), f"{base}/connections",
                          f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/connections").select(*CONN_TABLE_COLUMNS)
