"""The detectors as Structured Streaming queries.

Each query reads a log folder as an unbounded stream, keeps counts per host
and 10-minute epoch and reports an epoch once the largest event time read,
minus ``lateness``, has passed its end. Rows that lie further behind are
dropped, also while their epoch is open. Connections are counted in Spark's
streaming state, packets by :mod:`trafficlens.streaming.packets`.

* Every row read advances event time: the service filter is applied above
  the watermark, written so that the optimizer cannot push it below.
* A connection counts once per ``uid``: repeated rows are dropped by
  streaming de-duplication on ``(uid, end_ts)`` (copies are identical).
* The end of the input is an event of its own: :func:`close_input` writes a
  one-row *clock* file whose time passes every open epoch, so the last
  epochs are reported too. The clock is a second file stream, unioned
  below the watermark and filtered out above it.
* Alerts leave through ``foreachBatch``; each micro-batch overwrites its own
  ``batch=<id>`` folder, so a batch replayed after a restart replaces its
  earlier output rather than duplicating it. Progress and state live in the
  checkpoint folder, so a stopped query resumes where it stopped.

:func:`run_stream_all_detector_alerts` runs all ten detectors from one
stream per log: connections and short connections share one state, and
packet counts and both size signals share one size-keyed histogram. Sizes are
ranked and banded when an epoch closes, as all its sizes close together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens import config
from trafficlens.operators.epochs import oriented
from trafficlens.operators.filters import is_short, service_traffic
from trafficlens.operators.sizes import best_band, size_bands, top_sizes
from trafficlens.plans.alerts import ALERT_COLUMNS, ALL_DETECTORS_SQL, pad_alert_columns
from trafficlens.plans.notices import to_notices, write_notice_log
from trafficlens.session import run_dir
from trafficlens.streaming.packets import closed_epochs
from trafficlens.sources.tables import CONN_LOG, PACKET_LOG, stream_glob, table_path

CLOCK = T.StructType([T.StructField("ts", T.TimestampType())])
END_OF_TIME = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
LATENESS = "1 hour"
GROUP = ["window_start", "window_end", "orientation", "host"]


def init_clock(spark: SparkSession, clock_dir: str) -> None:
    """Create the (empty) clock folder that marks the end of the input."""
    spark.createDataFrame([], CLOCK).write.mode("append").parquet(clock_dir)


def close_input(spark: SparkSession, clock_dir: str, until: dt.datetime = END_OF_TIME) -> None:
    """Declare the input complete up to ``until``: later micro-batches close every epoch before it."""
    spark.createDataFrame([(until,)], CLOCK).coalesce(1).write.mode("append").parquet(
        f"{clock_dir}/tick={uuid.uuid4().hex}")


def with_clock(spark: SparkSession, data: DataFrame, clock_dir: str, time_col: str) -> DataFrame:
    ticks = spark.readStream.schema(CLOCK).option("recursiveFileLookup", True).parquet(clock_dir)
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in data.schema.fields if f.name != time_col]
    return data.unionByName(ticks.select(F.col("ts").alias(time_col), *fill))


def conn_stream(spark: SparkSession, source: str, clock_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CONN_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_clock(spark, reader.parquet(source), clock_dir, "end_ts")


def packet_stream(spark: SparkSession, source: str, clock_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PACKET_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_clock(spark, reader.parquet(source), clock_dir, "ts")


def _kept(time_col: str, predicate: Column) -> Column:
    # One conjunct that names the event-time column stays above the watermark,
    # so rows outside the service still advance event time.
    return F.when(F.col(time_col).isNotNull(), F.coalesce(predicate, F.lit(False))).otherwise(F.lit(False))


def count_epochs(rows: DataFrame, metric: str, *, lateness: str = LATENESS, port: int = config.SERVICE_PORT,
                 proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH,
                 max_us: int = config.SHORT_CONN_MAX_US) -> DataFrame:
    """Streaming counts per orientation, host and closed epoch for ``conn_count`` or ``short_conn``."""
    pred = service_traffic(port, proto)
    if metric == "short_conn":
        pred = pred & is_short(max_us)
    kept = rows.withWatermark("end_ts", lateness).filter(_kept("end_ts", pred)).dropDuplicates(["uid", "end_ts"])
    exploded = kept.select("end_ts", F.explode(oriented(kept)).alias("o")).filter(F.col("o.host").isNotNull())
    agg = exploded.groupBy(F.window("end_ts", epoch).alias("w"), F.col("o.orientation").alias("orientation"),
                           F.col("o.host").alias("host")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select("orientation", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "host", "n")


def _detector(family: str) -> Column:
    return F.concat(F.lit(family + "_"), F.when(F.col("orientation") == "destination", "dest").otherwise("orig"))


def _write_batch(alerts: DataFrame, family: str, out_dir: str, batch_id: int) -> None:
    alerts = alerts.persist()
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
    notices = to_notices(alerts.withColumn("detector", _detector(family)))
    write_notice_log(notices, f"{out_dir}/notices/batch={batch_id}", mode="overwrite")
    alerts.unpersist()


def count_sink(family: str, out_dir: str, threshold: int = config.COUNT_THRESHOLD):
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.filter(F.col("n") >= F.lit(threshold)), family, out_dir, batch_id)
    return sink


def packet_count_sink(out_dir: str, threshold: int = config.COUNT_THRESHOLD):
    counts = count_sink("packet_count", out_dir, threshold)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts(batch.groupBy("orientation", "window_start", "window_end", "host").agg(F.sum("n").alias("n")), batch_id)
    return sink


def equal_sized_sink(out_dir: str, threshold: int = config.SIZE_THRESHOLD, k: int = config.TOP_SIZES):
    def sink(batch: DataFrame, batch_id: int) -> None:
        ranked = top_sizes(batch.filter(F.col("size").isNotNull()), k, min_count=threshold, group=GROUP)
        _write_batch(ranked.select("orientation", "window_start", "window_end", "host", "size", "n", "epsilon"),
                     "equal_sized", out_dir, batch_id)
    return sink


def similar_sized_sink(out_dir: str, threshold: int = config.SIZE_THRESHOLD, deviation: int = config.SIZE_DEVIATION):
    def sink(batch: DataFrame, batch_id: int) -> None:
        best = best_band(size_bands(batch.filter(F.col("size").isNotNull()), deviation, GROUP), threshold, GROUP)
        _write_batch(best.select("orientation", "window_start", "window_end", "host", "size", "n", "n_sizes"),
                     "similar_sized", out_dir, batch_id)
    return sink


def start(query: DataFrame, sink, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a streaming query with an exactly-once ``foreachBatch`` sink and a checkpoint."""
    writer = query.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts").select(*columns)


def _replay(spark: SparkSession, job: str, start_query, columns: list[str]) -> DataFrame:
    """Run a detector stream over a stored table until its end, closing the last epochs.

    ``start_query`` starts it, given the run's folder and its clock.
    """
    base = run_dir(spark, job)
    clock = f"{base}/clock"
    init_clock(spark, clock)
    start_query(base, clock).awaitTermination()
    close_input(spark, clock)
    start_query(base, clock).awaitTermination()
    return read_alerts(spark, base, columns)


def _replay_conns(spark: SparkSession, data_dir: str, metric: str, lateness: str, threshold: int) -> DataFrame:
    def start_query(base: str, clock: str) -> StreamingQuery:
        rows = conn_stream(spark, stream_glob(table_path(data_dir, "conn_log")), clock)
        return start(count_epochs(rows, metric, lateness=lateness), count_sink(metric, base, threshold), f"{base}/checkpoint")

    return _replay(spark, f"stream_{metric}_alerts", start_query, COUNT_COLUMNS)


def _replay_packets(spark: SparkSession, data_dir: str, family: str, sink_for, lateness: str, columns: list[str]) -> DataFrame:
    def start_query(base: str, clock: str) -> StreamingQuery:
        rows = packet_stream(spark, stream_glob(table_path(data_dir, "packet_log")), clock)
        return start(rows, closed_epochs(sink_for(base), base, lateness), f"{base}/checkpoint")

    return _replay(spark, f"stream_{family}_alerts", start_query, columns)


COUNT_COLUMNS = ["orientation", "window_start", "window_end", "host", "n"]


def run_stream_conn_count_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                 threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Connection-count alerts, both orientations, from conn_log read as a stream."""
    return _replay_conns(spark, data_dir, "conn_count", lateness, threshold)


def run_stream_short_conn_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                 threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Short-connection alerts, both orientations, from conn_log read as a stream."""
    return _replay_conns(spark, data_dir, "short_conn", lateness, threshold)


def run_stream_packet_count_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                   threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Packet-count alerts, both orientations, from packet_log read as a stream."""
    return _replay_packets(spark, data_dir, "packet_count", lambda out: packet_count_sink(out, threshold), lateness,
                           COUNT_COLUMNS)


def run_stream_equal_sized_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                  threshold: int = config.SIZE_THRESHOLD) -> DataFrame:
    """Equal-size response alerts, both orientations, from packet_log read as a stream."""
    return _replay_packets(spark, data_dir, "equal_sized", lambda out: equal_sized_sink(out, threshold), lateness,
                           ["orientation", "window_start", "window_end", "host", "size", "n", "epsilon"])


def run_stream_similar_sized_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                    threshold: int = config.SIZE_THRESHOLD) -> DataFrame:
    """Similar-size response alerts, both orientations, from packet_log read as a stream."""
    return _replay_packets(spark, data_dir, "similar_sized", lambda out: similar_sized_sink(out, threshold), lateness,
                           ["orientation", "window_start", "window_end", "host", "size", "n", "n_sizes"])


def connection_epochs(rows: DataFrame, *, lateness: str = LATENESS, port: int = config.SERVICE_PORT,
                      proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH,
                      max_us: int = config.SHORT_CONN_MAX_US) -> DataFrame:
    """Streaming ``conns`` and ``short`` per orientation, host and closed epoch, in one state."""
    kept = rows.withWatermark("end_ts", lateness).filter(_kept("end_ts", service_traffic(port, proto)))
    kept = kept.dropDuplicates(["uid", "end_ts"])
    exploded = kept.select("end_ts", "duration_us", F.explode(oriented(kept)).alias("o")).filter(
        F.col("o.host").isNotNull())
    agg = exploded.groupBy(F.window("end_ts", epoch).alias("w"), F.col("o.orientation").alias("orientation"),
                           F.col("o.host").alias("host")).agg(
        F.count(F.lit(1)).alias("conns"), F.count_if(is_short(max_us)).alias("short"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orientation",
                      "host", "conns", "short")


def _write_alerts(alerts: DataFrame, out_dir: str, log: str, batch_id: int) -> None:
    alerts = alerts.persist()
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/log={log}/batch={batch_id}")
    write_notice_log(to_notices(alerts), f"{out_dir}/notices/log={log}/batch={batch_id}", mode="overwrite")
    alerts.unpersist()


def connection_sink(out_dir: str, threshold: int = config.COUNT_THRESHOLD):
    """Connection-count and short-connection alerts of the epochs that just closed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select("window_start", "window_end", "host", F.explode(F.array(
            F.struct(_detector("conn_count").alias("detector"), F.col("conns").alias("n")),
            F.struct(_detector("short_conn").alias("detector"), F.col("short").alias("n")))).alias("a"))
        alerts = pairs.select("a.detector", "window_start", "window_end", "host", "a.n").filter(
            F.col("n") >= F.lit(threshold))
        _write_alerts(pad_alert_columns(alerts), out_dir, "conn", batch_id)
    return sink


def packet_sink(out_dir: str, count_threshold: int = config.COUNT_THRESHOLD,
                size_threshold: int = config.SIZE_THRESHOLD, k: int = config.TOP_SIZES,
                deviation: int = config.SIZE_DEVIATION):
    """Packet-count, equal-size and similar-size alerts of the epochs that just closed.

    All size keys of one epoch close in the same micro-batch, so the
    per-epoch sums, rankings and bands see whole epochs.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = (batch.groupBy(*GROUP).agg(F.sum("n").alias("n")).filter(F.col("n") >= F.lit(count_threshold))
                  .select(_detector("packet_count").alias("detector"), "window_start", "window_end", "host", "n"))
        hist = batch.filter(F.col("size").isNotNull())
        equal = (top_sizes(hist, k, min_count=size_threshold, group=GROUP)
                 .select(_detector("equal_sized").alias("detector"), "window_start", "window_end", "host", "n",
                         "size", "epsilon"))
        similar = (best_band(size_bands(hist, deviation, GROUP), size_threshold, GROUP)
                   .select(_detector("similar_sized").alias("detector"), "window_start", "window_end", "host",
                           "n", "size", "n_sizes"))
        _write_alerts(pad_alert_columns(counts).unionByName(pad_alert_columns(equal)).unionByName(pad_alert_columns(similar)), out_dir,
                      "packet", batch_id)
        batch.unpersist()
    return sink


def run_stream_all_detector_alerts(spark: SparkSession, data_dir: str, lateness: str = LATENESS,
                                   count_threshold: int = config.COUNT_THRESHOLD,
                                   size_threshold: int = config.SIZE_THRESHOLD) -> DataFrame:
    """All ten detectors from one stream per log, into one alert table.

    The conn_log stream keeps one state (connections and short ones per
    host-epoch) for four detectors; the packet_log stream keeps one size-keyed
    histogram, in files, for the other six. Both queries run side by side against one
    clock, each with its own checkpoint.
    """
    base = run_dir(spark, "stream_all_detector_alerts")
    clock = f"{base}/clock"
    init_clock(spark, clock)
    conn_src = stream_glob(table_path(data_dir, "conn_log"))
    pkt_src = stream_glob(table_path(data_dir, "packet_log"))
    for closing in (False, True):
        if closing:
            close_input(spark, clock)
        running = [
            start(connection_epochs(conn_stream(spark, conn_src, clock), lateness=lateness),
                  connection_sink(base, count_threshold), f"{base}/checkpoint/conn"),
            start(packet_stream(spark, pkt_src, clock),
                  closed_epochs(packet_sink(base, count_threshold, size_threshold), f"{base}/packets", lateness),
                  f"{base}/checkpoint/packet"),
        ]
        for q in running:
            q.awaitTermination()
    return spark.read.parquet(f"{base}/alerts").select(*ALERT_COLUMNS)


def _stream_sql(family: str) -> str:
    from trafficlens.plans.detectors import detector_sql

    extra = {"equal_sized": ", size, n, epsilon", "similar_sized": ", size, n, n_sizes"}.get(family, ", n")
    return "\nUNION ALL\n".join(
        f"SELECT '{o}' AS orientation, window_start, window_end, host{extra} FROM ({detector_sql(f'{family}_{s}')})"
        for o, s in (("destination", "dest"), ("origin", "orig")))


# Reference SQL (DuckDB): over a whole table, a stream reports what the batch detectors do.
STREAM_CONN_COUNT_SQL = _stream_sql("conn_count")
STREAM_SHORT_CONN_SQL = _stream_sql("short_conn")
STREAM_PACKET_COUNT_SQL = _stream_sql("packet_count")
STREAM_EQUAL_SIZED_SQL = _stream_sql("equal_sized")
STREAM_SIMILAR_SIZED_SQL = _stream_sql("similar_sized")

STREAM_ALL_DETECTORS_SQL = ALL_DETECTORS_SQL
