"""Captured frames read as a stream and turned into connections, each reported once it has gone silent.

Frames may arrive late and out of order, and one that arrives late can join
or split sessions. So frames wait until time has passed them by ``lateness``:
by then no earlier one can follow. They are then cut into sessions by the
same operator that batch jobs use. A session is complete when another one
follows it between the same endpoints, or when no frame can come within
``idle`` of its last one. Of a session that goes on, only its sums and its
last frame are kept, which is put before the next frames; a connection that
never falls silent takes one row, however long it lasts.

What one micro-batch leaves for the next lies in a folder under its number,
so a batch that is replayed after a restart starts from the same state and
writes the same connections again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import interval_micros
from trafficlens.operators.sessions import ACK, SYN, orient_packets, tcp_frames
from trafficlens.plans.captures import ROLLUP_COLUMNS, ROLLUP_CONNS_SQL
from trafficlens.session import run_dir
from trafficlens.sources.tables import CAPTURE_FRAMES, stream_glob, table_path
from trafficlens.streaming.detectors import LATENESS, close_input, init_clock, start, with_clock

ENDS = ["orig_h", "orig_p", "resp_h", "resp_p"]
CONN = ("orig_h string, orig_p int, resp_h string, resp_p int, proto string, start_ts timestamp, end_ts timestamp, "
        "duration_us long, frames long, orig_frames long, payload_bytes long")
OPEN = f"{CONN}, bare boolean"
CARRIED = -1  # the frame number of a session's last known frame; numbers of captured ones begin at 1


def _last_frames(sessions: DataFrame) -> DataFrame:
    """A frame that stands for each session so far: it comes from the originator, and is a bare SYN if the last one was."""
    values = {"file": F.lit(""), "frame_no": F.lit(CARRIED), "ts": F.col("end_ts"), "src_ip": F.col("orig_h"),
              "src_port": F.col("orig_p"), "dst_ip": F.col("resp_h"), "dst_port": F.col("resp_p"), "proto": F.lit("TCP"),
              "frame_len": F.lit(0), "payload_len": F.lit(0), "tcp_flags": F.when(F.col("bare"), SYN).otherwise(ACK),
              "checksum": F.lit(0)}
    return sessions.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in CAPTURE_FRAMES.fields])


def continue_sessions(frames: DataFrame, known: DataFrame, idle: str = "5 minutes") -> DataFrame:
    """Sessions of ``frames``, joined to the ``known`` ones that they continue.

    Adds ``bare`` (the last frame is a bare SYN) and ``last`` (no other
    session follows between these endpoints).
    """
    packets = orient_packets(frames.unionByName(_last_frames(known)), idle)
    new, place = F.col("frame_no") != CARRIED, F.struct("ts", "file", "frame_no")
    found = packets.groupBy("session", *ENDS).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count_if(new).alias("frames"),
        F.count_if(new & F.col("is_orig")).alias("orig_frames"), F.sum("payload_len").alias("payload_bytes"),
        F.max(~new).alias("continued"), F.max_by("flags", place).alias("flags"))
    before = known.select(*ENDS, F.lit(True).alias("continued"), F.struct("start_ts", "frames", "orig_frames", "payload_bytes").alias("k"))
    found = found.join(before, [*ENDS, "continued"], "left")
    sums = [(F.col(c) + F.coalesce(F.col("k")[c], F.lit(0))).alias(c) for c in ("frames", "orig_frames", "payload_bytes")]
    start_ts = F.coalesce("k.start_ts", "start_ts")
    # A session is named after its endpoints and its number among theirs.
    pair, number = F.regexp_replace("session", r"\|\d+$", ""), F.substring_index("session", "|", -1).cast("long")
    rows = found.select(*ENDS, F.lit("tcp").alias("proto"), start_ts.alias("start_ts"), "end_ts",
                        (F.unix_micros("end_ts") - F.unix_micros(start_ts)).alias("duration_us"), *sums,
                        (F.col("flags").bitwiseAND(SYN | ACK) == SYN).alias("bare"), pair.alias("pair"), number.alias("number"))
    latest = rows.groupBy("pair").agg(F.max("number").alias("number"), F.lit(True).alias("last"))
    return rows.join(latest, ["pair", "number"], "left").select(*ROLLUP_COLUMNS, "bare", F.coalesce("last", F.lit(False)).alias("last"))


def session_sink(out_dir: str, idle: str = "5 minutes", lateness: str = LATENESS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes completed connections to ``<out_dir>/conns/batch=<id>``.

    A frame more than ``lateness`` behind the largest time of earlier batches is dropped.
    """
    late, silence = interval_micros(lateness), interval_micros(idle)

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def left(name: str, schema) -> DataFrame:
            path = f"{out_dir}/state/batch={batch_id - 1}/{name}"
            return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)

        def leave(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(f"{out_dir}/state/batch={batch_id}/{name}")

        us, end = F.unix_micros("ts"), F.unix_micros("end_ts")
        times = [row.latest for row in left("time", "latest long").collect()]
        fresh = batch.where(us >= times[0] - late) if times else batch
        times = [t for t in (*times, batch.agg(F.max(us)).first()[0]) if t is not None]
        passed = max(times) - late if times else 0
        frames = tcp_frames(fresh).unionByName(left("waiting", CAPTURE_FRAMES))
        leave("waiting", frames.where(us >= passed))
        sessions = continue_sessions(frames.where(us < passed), left("open", OPEN), idle).checkpoint()
        goes_on = F.col("last") & (end + silence >= passed)
        leave("open", sessions.where(goes_on).drop("last"))
        sessions.where(~goes_on).select(*ROLLUP_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/conns/batch={batch_id}")
        leave("time", spark.createDataFrame([(t,) for t in times and [max(times)]], "latest long").coalesce(1))

    return take


def frame_stream(spark: SparkSession, source: str, clock_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CAPTURE_FRAMES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_clock(spark, reader.parquet(source), clock_dir, "ts")


def read_conns(spark: SparkSession, out_dir: str) -> DataFrame:
    """The connections reported so far."""
    return spark.read.schema(CONN).parquet(f"{out_dir}/conns").select(*ROLLUP_COLUMNS)


def run_stream_captures_to_conns(spark: SparkSession, data_dir: str, idle: str = "5 minutes", lateness: str = LATENESS) -> DataFrame:
    """Connection records from capture_frames read as a stream until its end."""
    base = run_dir(spark, "stream_captures_to_conns")
    clock = f"{base}/clock"
    init_clock(spark, clock)
    for closing in (False, True):
        if closing:
            close_input(spark, clock)
        rows = frame_stream(spark, stream_glob(table_path(data_dir, "capture_frames")), clock)
        start(rows, session_sink(base, idle, lateness), f"{base}/checkpoint").awaitTermination()
    return read_conns(spark, base)


# Reference SQL (DuckDB): over a whole table, the stream reports what the batch job does.
STREAM_CAPTURES_TO_CONNS_SQL = ROLLUP_CONNS_SQL
