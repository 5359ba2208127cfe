"""Day-partitioned connection and packet tables, loaded idempotently.

* Connections are keyed by ``uid``: repeated deliveries of a connection are
  identical copies and collapse to one row. Merging the same input again,
  or any part of it, leaves the table unchanged; new uids only add rows.
* Packets keep every row (retransmissions have their own ``pkt_id``); a
  rerun overwrites the days it covers instead of appending.

``day`` is the UTC date of ``end_ts`` (connections) or ``ts`` (packets), so
detectors reading one day prune every other partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import utc_day
from trafficlens.session import ensure_checkpoint_dir, run_dir
from trafficlens.sources.tables import CONN_LOG, PACKET_LOG, conform, read_if_there, read_table

CONN_TABLE_COLUMNS = [f.name for f in CONN_LOG.fields] + ["day"]
PACKET_TABLE_COLUMNS = [f.name for f in PACKET_LOG.fields] + ["day"]
# Table schemas, given when reading back so that an empty input reads as an empty table.
CONN_TABLE = T.StructType(CONN_LOG.fields + [T.StructField("day", T.DateType())])
PACKET_TABLE = T.StructType(PACKET_LOG.fields + [T.StructField("day", T.DateType())])


def merge_conn_log(conns: DataFrame, table: str) -> DataFrame:
    """Add the connections that the day-partitioned table at ``table`` lacks, by ``uid``; return them.

    Stored rows are never rewritten, so a run that fails loses nothing, and
    repeating it adds only what is still missing. Copies of a connection end
    on the same day, so only the stored uids of the input's days are read.
    """
    spark = conns.sparkSession
    ensure_checkpoint_dir(spark)
    new = conform(conns, CONN_LOG, "conn_log").dropDuplicates(["uid"]).withColumn("day", utc_day("end_ts"))
    first, last = new.agg(F.min("day"), F.max("day")).first()
    stored = read_if_there(spark, table, CONN_TABLE).select("day", "uid")
    if first is not None:
        stored = stored.where(F.col("day").between(first, last) | F.col("day").isNull())
    same = (new["uid"] == stored["uid"]) & new["day"].eqNullSafe(stored["day"])
    added = new.join(stored, same, "left_anti").checkpoint()
    added.write.mode("append").partitionBy("day").parquet(table)
    return added


def load_packet_log(packets: DataFrame, table: str) -> None:
    """Write packets into the day-partitioned table, replacing the days the input covers."""
    rows = conform(packets, PACKET_LOG, "packet_log").withColumn("day", utc_day("ts"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(table))


def run_ingest_conn_log(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge conn_log into a connections table keyed by uid, partitioned by day."""
    target = table or run_dir(spark, "connections")
    merge_conn_log(read_table(spark, data_dir, "conn_log"), target)
    return spark.read.schema(CONN_TABLE).parquet(target).select(*CONN_TABLE_COLUMNS)


def run_ingest_packet_log(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load packet_log into a packets table partitioned by day."""
    target = table or run_dir(spark, "packets")
    load_packet_log(read_table(spark, data_dir, "packet_log"), target)
    return spark.read.schema(PACKET_TABLE).parquet(target).select(*PACKET_TABLE_COLUMNS)


INGEST_CONN_LOG_SQL = """
SELECT DISTINCT uid, ts, end_ts, orig_h, orig_p, resp_h, resp_p, proto, service, duration_us, orig_pkts, resp_pkts,
       orig_bytes, resp_bytes, conn_state, CAST(make_timestamp(epoch_us(end_ts)) AS DATE) AS day
FROM conn_log
"""

INGEST_PACKET_LOG_SQL = """
SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM packet_log
"""
