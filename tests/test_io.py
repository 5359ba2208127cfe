"""Round trips: feature CSV, notice log, ingestion tables and capture files."""

import datetime as dt
import os
import struct
import tempfile

from tests.builders import at, conns, packets
from trafficlens.operators.filters import FEATURES
from trafficlens.plans import features as X
from trafficlens.plans.alerts import all_detectors
from trafficlens.sources import ingest as I
from trafficlens.sources.tables import read_flow_records


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_feature_csv_round_trip(spark, sf01):
    feats = X.flow_features(read_flow_records(spark, sf01)).select(*FEATURES)
    path = os.path.join(_tmp("features-"), "out")
    X.write_features(feats, path)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",") == list(X.FEATURE_HEADERS.values())
    back = X.read_features(spark, path)
    assert back.exceptAll(feats).count() == 0 and feats.exceptAll(back).count() == 0


def test_connection_merge_is_idempotent(spark, sf01):
    table = os.path.join(_tmp("connections-"), "t")
    raw = I.read_table(spark, sf01, "conn_log")
    I.merge_conn_log(raw.limit(1000), table)
    first = spark.read.parquet(table).count()
    I.merge_conn_log(raw.limit(1000), table)
    I.merge_conn_log(raw.limit(200), table)
    assert spark.read.parquet(table).count() == first
    I.merge_conn_log(raw, table)
    merged = spark.read.parquet(table)
    assert merged.count() == raw.select("uid").distinct().count() == merged.select("uid").distinct().count()


def test_merge_rejects_missing_columns(spark):
    df = conns(spark, [{}]).drop("conn_state")
    try:
        I.merge_conn_log(df, os.path.join(_tmp("bad-"), "t"))
    except ValueError as exc:
        assert "conn_state" in str(exc)
    else:
        raise AssertionError("missing column accepted")


def test_packet_reload_replaces_days(spark, sf01):
    table = os.path.join(_tmp("packets-"), "t")
    raw = I.read_table(spark, sf01, "packet_log")
    I.load_packet_log(raw, table)
    I.load_packet_log(raw, table)
    assert spark.read.parquet(table).count() == raw.count()


def _pcap(frames):
    out = [struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)]
    for us, frame in frames:
        out.append(struct.pack("<IIII", us // 1_000_000, us % 1_000_000, len(frame), len(frame)) + frame)
    return b"".join(out)


def _tcp_frame(src, dst, sport, dport, flags, payload):
    tcp = struct.pack("!HHIIBBHHH", sport, dport, 0, 0, 5 << 4, flags, 1024, 0xBEEF, 0) + bytes(payload)
    ip = struct.pack("!BBHHHBBH", 0x45, 0, 20 + len(tcp), 0, 0, 64, 6, 0) + bytes(src) + bytes(dst)
    return bytes(12) + struct.pack("!H", 0x0800) + ip + tcp


def _ipv6_frame(headers, code, rest):
    """``headers`` are extension headers: (their own code, bytes without the code of the next one)."""
    codes = [c for c, _ in headers] + [code]
    body = b"".join(bytes([following]) + h for following, (_, h) in zip(codes[1:], headers)) + rest
    ip = struct.pack("!IHBB", 6 << 28, len(body), codes[0], 64) + bytes(15) + b"\x01" + bytes(15) + b"\x02"
    return bytes(12) + struct.pack("!H", 0x86DD) + ip + body


def _plain_audit(content):
    """Status, frames, TCP frames, first and last time and place of damage, frame by frame."""
    try:
        data = bytes.fromhex(content)
    except ValueError:
        data = b""
    order = {b"\xa1\xb2\xc3\xd4": ">", b"\xd4\xc3\xb2\xa1": "<"}.get(data[:4])
    if len(data) < 24 or not order:
        return "unreadable", 0, 0, None, None, None
    at, times, tcp = 24, [], 0
    while at + 16 <= len(data):
        seconds, micros, captured, _ = struct.unpack_from(order + "IIII", data, at)
        if at + 16 + captured > len(data):
            break
        frame = data[at + 16:at + 16 + captured]
        times.append(seconds * 1_000_000 + micros)
        kind = frame[12:14]
        if kind == b"\x08\x00" and len(frame) >= 34:
            tcp += frame[23] == 6
        elif kind == b"\x86\xdd" and len(frame) >= 54:
            code, place = frame[20], 54
            while code in (0, 43, 44, 51, 60, 135, 139, 140) and place + 2 <= len(frame):
                step = 8 if code == 44 else (frame[place + 1] + 2) * 4 if code == 51 else (frame[place + 1] + 1) * 8
                code, place = frame[place], place + step
            tcp += code == 6
        at += 16 + captured
    damaged = at < len(data)
    return ("damaged" if damaged else "complete", len(times), tcp, min(times, default=None), max(times, default=None),
            at if damaged else None)
