"""Stored alerts brought up to date when packets of another sensor arrive afterwards.

What is kept of the packets are their counts per orientation, host, epoch and
response size, one folder per sensor. New packets touch few hosts and
epochs, so alerts are worked out again for those only, from the counts of all
sensors together. A sensor's packets that arrive a second time replace its
counts by the same ones, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import utc_day
from trafficlens.operators.filters import filter_service
from trafficlens.plans.alerts import ALERT_COLUMNS, ALL_DETECTORS_SQL, ORIENTED, packet_alerts, packet_stats
from trafficlens.session import run_dir
from trafficlens.sources.tables import read_burst_packets, read_if_there, read_packet_log

COUNTS = "window_start timestamp, window_end timestamp, orientation string, host string, size long, n long, sensor string"
ALERTS = ("detector string, window_start timestamp, window_end timestamp, host string, n long, size long, n_sizes long, "
          "epsilon long, day date")
HOST_EPOCH = ["orientation", "window_start", "host"]


def read_alert_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts as they stand."""
    return read_if_there(spark, f"{table_dir}/alerts", ALERTS).select(*ALERT_COLUMNS)


def add_packets(packets: DataFrame, sensor: str, table_dir: str) -> DataFrame:
    """Count a sensor's packets, revise the alerts that they touch and return what changed.

    One row for each alert that was added, removed or changed. Two alerts are
    the same if detector, epoch and host agree, and for equal sizes the size.
    ``size`` and ``n_sizes`` are those of the revised alert, or of the removed one.
    """
    spark = packets.sparkSession
    stats = packet_stats(filter_service(packets)).withColumn("sensor", F.lit(sensor))
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sensor").parquet(f"{table_dir}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{table_dir}/counts")
    touched = counts.where(F.col("sensor") == sensor).select(*HOST_EPOCH).distinct()
    together = counts.join(touched, HOST_EPOCH, "left_semi").groupBy(*ORIENTED, "size").agg(F.sum("n").alias("n")).checkpoint()
    revised = packet_alerts(together)

    orientation = F.when(F.col("detector").endswith("_dest"), "destination").otherwise("origin")
    stored = read_alert_table(spark, table_dir).withColumn("orientation", orientation)
    old = stored.join(touched, HOST_EPOCH, "left_semi").select(*ALERT_COLUMNS)
    same_size = F.when(F.col("detector").startswith("equal_sized"), F.col("size")).otherwise(-1)
    key = ["detector", "window_start", "host", "kind"]
    a, b = (t.withColumn("kind", same_size).select(*key, F.struct("n", "size", "n_sizes").alias(name))
            for t, name in ((old, "old"), (revised, "new")))
    both = a.join(b, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("new", "old")
    changes = both.select("detector", "window_start", "host", shown["size"].alias("size"), shown["n_sizes"].alias("n_sizes"),
                          change.alias("change"), F.col("old.n").alias("old_n"), F.col("new.n").alias("new_n")).checkpoint()

    # Only days with a change are written again. Counts never shrink, so no day loses its last alert.
    days = changes.select(utc_day("window_start").alias("day")).distinct()
    kept = stored.join(touched, HOST_EPOCH, "left_anti").select(*ALERT_COLUMNS)
    table = kept.union(revised.select(*ALERT_COLUMNS)).withColumn("day", utc_day("window_start"))
    (table.join(days, "day", "left_semi").checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{table_dir}/alerts"))
    return changes


def run_backfill_alerts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Alerts from the packet log, then revised with the burst sensor's packets; returns what the latter changed."""
    table_dir = table_dir or run_dir(spark, "alert_table")
    add_packets(read_packet_log(spark, data_dir), "packet_log", table_dir)
    return add_packets(read_burst_packets(spark, data_dir), "bursts", table_dir)


# Reference SQL (DuckDB): both sets of alerts in full, then compared.
_OF_PACKETS = "SELECT *, CASE WHEN starts_with(detector, 'equal') THEN size ELSE -1 END AS kind FROM ({}) WHERE NOT contains(detector, 'conn')"

BACKFILL_ALERTS_SQL = f"""
WITH a AS ({_OF_PACKETS.format(ALL_DETECTORS_SQL)}),
b AS (WITH packet_log AS (SELECT * FROM main.packet_log UNION ALL SELECT * FROM burst_packets) {_OF_PACKETS.format(ALL_DETECTORS_SQL)})
SELECT coalesce(a.detector, b.detector) AS detector, coalesce(a.window_start, b.window_start) AS window_start,
       coalesce(a.host, b.host) AS host, CASE WHEN b.n IS NULL THEN a.size ELSE b.size END AS size,
       CASE WHEN b.n IS NULL THEN a.n_sizes ELSE b.n_sizes END AS n_sizes,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change, a.n AS old_n, b.n AS new_n
FROM a FULL JOIN b ON a.detector = b.detector AND a.window_start = b.window_start AND a.host = b.host AND a.kind = b.kind
WHERE a.n IS DISTINCT FROM b.n OR a.size IS DISTINCT FROM b.size OR a.n_sizes IS DISTINCT FROM b.n_sizes
"""
