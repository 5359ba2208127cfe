"""Sessionise captured TCP frames into connections.

Frames carry no connection id or direction. Frames sharing an unordered
endpoint pair, in ``(ts, file, frame_no)`` order, form sessions: a new
session starts after more than ``idle`` of silence, or at a bare SYN (SYN
set, ACK clear) unless the previous frame was a bare SYN too. The
originator is the sender of the session's first frame, or its receiver
when that frame is a SYN-ACK.

A window over whole endpoint pairs would put one long, busy connection in
one task. Instead each pair's frames are cut into short time chunks, and
each chunk into parts wherever a session starts inside it. Frames are
written once, with the number of their part. All else is worked out on the
parts: the last frame of the previous chunk tells whether a chunk's first
part goes on with a session, sessions are numbered over the chunks, and the
earliest part of a session names its originator. One join then brings the
result back to the frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import interval_micros
from trafficlens.session import ensure_checkpoint_dir

FIN, SYN, RST, PSH, ACK = 1, 2, 4, 8, 16
PAIR = ["lo_ip", "lo_port", "hi_ip", "hi_port"]


def _flag(c, bit: int):
    return (F.col(c).bitwiseAND(F.lit(bit))) != 0


def tcp_frames(frames: DataFrame) -> DataFrame:
    """TCP frames with both addresses, both ports and flags present."""
    return frames.filter((F.col("proto") == "TCP") & F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()
                         & F.col("src_port").isNotNull() & F.col("dst_port").isNotNull()
                         & F.col("tcp_flags").isNotNull())


def orient_packets(frames: DataFrame, idle: str = "5 minutes", chunk: str = "1 minute") -> DataFrame:
    """One row per kept TCP frame with its session, originator, responder and direction.

    ``chunk`` bounds how much of a busy pair one task sorts; the result does not depend on it.
    """
    ensure_checkpoint_dir(frames.sparkSession)
    idle_us, chunk_us = interval_micros(idle), interval_micros(chunk)

    def starts(prev, this):
        return prev.isNull() | (this["us"] - prev["us"] > idle_us) | (this["bare"] & ~prev["bare"])

    src = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    dst = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    lo, hi = F.least(src, dst), F.greatest(src, dst)
    us, syn, ack = F.unix_micros("ts"), _flag("tcp_flags", SYN), _flag("tcp_flags", ACK)
    kept = tcp_frames(frames).select(
        "file", "frame_no", "ts", "tcp_flags", "payload_len", (src == lo).alias("from_lo"),
        lo["ip"].alias("lo_ip"), lo["port"].alias("lo_port"), hi["ip"].alias("hi_ip"), hi["port"].alias("hi_port"),
        F.floor(us / F.lit(chunk_us)).alias("chunk"), F.struct(us.alias("us"), (syn & ~ack).alias("bare")).alias("at"))

    in_order = Window.partitionBy(*PAIR, "chunk").orderBy("ts", "file", "frame_no")
    before = F.lag("at").over(in_order)
    cut = (before.isNotNull() & starts(before, F.col("at"))).cast("long")
    kept = kept.withColumn("cut", cut).withColumn(
        "part", F.sum("cut").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("cut").checkpoint()

    # The sender of a session's first frame opened it, unless that frame is an answer.
    opened_by_lo = F.col("from_lo") != (_flag("tcp_flags", SYN) & _flag("tcp_flags", ACK))
    place = F.struct("ts", "file", "frame_no")
    parts = kept.groupBy(*PAIR, "chunk", "part").agg(
        F.min_by("at", place).alias("first"), F.max_by("at", place).alias("last"),
        F.min_by(opened_by_lo, place).alias("by_lo")).checkpoint()
    over_time = Window.partitionBy(*PAIR).orderBy("chunk")
    chunks = parts.groupBy(*PAIR, "chunk").agg(
        F.min_by("first", "part").alias("first"), F.max_by("last", "part").alias("last"), F.max("part").alias("cuts"))
    chunks = chunks.withColumn("opens", starts(F.lag("last").over(over_time), F.col("first")).cast("long"))
    # Number of the session that a chunk's first part belongs to.
    number = F.sum(F.col("opens") + F.col("cuts")).over(over_time.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cuts")
    placed = parts.join(chunks.select(*PAIR, "chunk", number.alias("number")), [*PAIR, "chunk"]).select(
        *PAIR, "chunk", "part", "by_lo", (F.col("number") + F.col("part")).alias("session_no"))
    openers = placed.groupBy(*PAIR, "session_no").agg(F.min_by("by_lo", "chunk").alias("by_lo"))
    placed = placed.drop("by_lo").join(openers, [*PAIR, "session_no"])

    def end(of_opener: bool, field: str):
        return F.when(F.col("by_lo") == of_opener, F.col(f"lo_{field}")).otherwise(F.col(f"hi_{field}"))

    one_end = (F.col("lo_ip") == F.col("hi_ip")) & (F.col("lo_port") == F.col("hi_port"))
    return kept.join(placed, [*PAIR, "chunk", "part"]).select(
        "file", "frame_no", F.concat_ws("|", *PAIR, "session_no").alias("session"), "ts",
        end(True, "ip").alias("orig_h"), end(True, "port").alias("orig_p"),
        end(False, "ip").alias("resp_h"), end(False, "port").alias("resp_p"),
        ((F.col("from_lo") == F.col("by_lo")) | one_end).alias("is_orig"), F.col("tcp_flags").alias("flags"), "payload_len")


def rollup_conns(packets: DataFrame) -> DataFrame:
    """One connection per session: endpoints, start, end, duration and frame counts."""
    agg = packets.groupBy("session", "orig_h", "orig_p", "resp_h", "resp_p").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("frames"),
        F.count_if("is_orig").alias("orig_frames"), F.sum("payload_len").alias("payload_bytes"))
    duration = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    return agg.select("session", "orig_h", "orig_p", "resp_h", "resp_p", F.lit("tcp").alias("proto"), "start_ts",
                      "end_ts", duration.alias("duration_us"), "frames", "orig_frames", "payload_bytes")
