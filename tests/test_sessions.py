"""Sessionisation of captured frames: chunked windows equal one window per endpoint pair."""

import datetime as dt

import pytest
from trafficlens.operators.sessions import orient_packets, rollup_conns
from trafficlens.sources.tables import CAPTURE_FRAMES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def frames(spark, rows):
    out = []
    for i, (sec, src, sport, dst, dport, flags) in enumerate(rows):
        out.append(("f.pcap", i + 1, T0 + dt.timedelta(seconds=sec), src, sport, dst, dport, "TCP", 54, 0, flags, 0))
    return spark.createDataFrame(out, CAPTURE_FRAMES)


def test_silence_and_port_reuse_start_new_sessions(spark):
    c, s = "10.0.0.1", "10.9.9.9"
    df = frames(spark, [(0, c, 5000, s, 443, 2), (0.1, s, 443, c, 5000, 18), (0.2, c, 5000, s, 443, 16),
                        (400, c, 5000, s, 443, 16),
                        (401, c, 5000, s, 443, 2), (401.5, c, 5000, s, 443, 2)])
    got = orient_packets(df, chunk="1 minute").orderBy("frame_no").collect()
    sessions = [r.session for r in got]
    assert sessions[0] == sessions[1] == sessions[2]
    assert len({sessions[2], sessions[3], sessions[4]}) == 3
    assert sessions[4] == sessions[5]
    assert [r.is_orig for r in got[:3]] == [True, False, True]


def test_synack_first_makes_receiver_the_originator(spark):
    c, s = "10.0.0.1", "10.9.9.9"
    df = frames(spark, [(0, s, 443, c, 5000, 18), (0.1, c, 5000, s, 443, 16)])
    got = orient_packets(df).orderBy("frame_no").collect()
    assert (got[0].orig_h, got[0].resp_p, got[0].is_orig, got[1].is_orig) == (c, 443, False, True)
    conn = rollup_conns(orient_packets(df)).first()
    assert (conn.frames, conn.orig_frames, conn.duration_us) == (2, 1, 100000)
