"""Small hand-built traffic rows for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from trafficlens.sources.tables import CONN_LOG, FLOW_RECORDS, PACKET_LOG

T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def conns(spark, rows):
    """rows: dicts overriding a default HTTPS connection ending at T0 + 1 s."""
    out = []
    for i, r in enumerate(rows):
        base = dict(uid=f"C{i}", ts=at(0), end_ts=at(1), orig_h="10.0.0.1", orig_p=40000 + i, resp_h="10.9.9.9",
                    resp_p=443, proto="tcp", service="ssl", duration_us=500_000, orig_pkts=3, resp_pkts=3,
                    orig_bytes=10, resp_bytes=10, conn_state="SF")
        base.update(r)
        out.append(tuple(base[f.name] for f in CONN_LOG.fields))
    return spark.createDataFrame(out, CONN_LOG)


def packets(spark, rows):
    """rows: dicts overriding a default HTTPS response packet at T0 + 1 s."""
    out = []
    for i, r in enumerate(rows):
        base = dict(pkt_id=i, uid="C0", ts=at(1), orig_h="10.0.0.1", orig_p=40000, resp_h="10.9.9.9", resp_p=443,
                    proto="tcp", is_orig=False, flags="PA", payload_len=100)
        base.update(r)
        out.append(tuple(base[f.name] for f in PACKET_LOG.fields))
    return spark.createDataFrame(out, PACKET_LOG)


def responses(spark, histogram: dict[int, int], **common):
    """One response packet per count of each size: {size: count}."""
    rows = [dict(payload_len=size, **common) for size, n in histogram.items() for _ in range(n)]
    return packets(spark, rows)


def flows(spark, rows):
    out = []
    for i, r in enumerate(rows):
        base = dict(flow_id=i, capture_day="thu", dst_port=80, fwd_pkts=1, bwd_pkts=1, fwd_bytes=0, bwd_bytes=0,
                    flow_duration=1000, flow_bytes_per_s=1.0, flow_pkts_per_s=1.0, label="BENIGN")
        base.update(r)
        out.append(tuple(base[f.name] for f in FLOW_RECORDS.fields))
    return spark.createDataFrame(out, FLOW_RECORDS)
