"""Streams report what batch does over closed epochs, survive restarts and drop late rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import at, conns, packets
from trafficlens.plans import alerts as A
from trafficlens.plans import detectors as D
from trafficlens.streaming import detectors as S
from trafficlens.streaming import ingest as SI
from trafficlens.sources.ingest import CONN_TABLE_COLUMNS
from trafficlens.sources.tables import stream_glob, table_path
from trafficlens.streaming.packets import closed_epochs


def _run(spark, source, base, metric="conn_count", threshold=10, files_per_batch=None):
    rows = S.conn_stream(spark, source, f"{base}/clock", files_per_batch)
    q = S.start(S.count_epochs(rows, metric), S.count_sink(metric, base, threshold), f"{base}/checkpoint")
    q.awaitTermination()


def _alerts(spark, base):
    return sorted((r.orientation, r.window_start, r.host, r.n)
                  for r in S.read_alerts(spark, base, S.COUNT_COLUMNS).collect())


def test_restart_neither_repeats_nor_loses(spark):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    src = os.path.join(base, "src")
    S.init_clock(spark, f"{base}/clock")
    burst = [{"uid": f"a{i}", "end_ts": at(10 + i), "orig_h": "10.0.0.7"} for i in range(12)]
    later = [{"uid": f"b{i}", "end_ts": at(900 + i), "orig_h": "10.0.0.8"} for i in range(11)]
    conns(spark, burst[:6]).write.mode("append").parquet(f"{src}/part1")
    _run(spark, f"{src}/*", base, files_per_batch=1)
    conns(spark, burst[6:] + later).write.mode("append").parquet(f"{src}/part2")
    # Repeated deliveries of three connections.
    conns(spark, burst[:3]).write.mode("append").parquet(f"{src}/part3")
    _run(spark, f"{src}/*", base, files_per_batch=1)
    S.close_input(spark, f"{base}/clock")
    _run(spark, f"{src}/*", base, files_per_batch=1)
    got = _alerts(spark, base)
    ns = sorted(n for _, _, _, n in got)
    assert ns == [11, 11, 12, 12]
    assert len({(o, w, h) for o, w, h, _ in got}) == 4


def test_rows_for_a_reported_epoch_are_dropped(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    src = os.path.join(base, "src")
    S.init_clock(spark, f"{base}/clock")
    first = [{"uid": f"a{i}", "end_ts": at(i)} for i in range(10)] + [{"uid": "z", "end_ts": at(3 * 3600)}]
    conns(spark, first).write.mode("append").parquet(f"{src}/part1")
    _run(spark, f"{src}/*", base)
    late = [{"uid": f"late{i}", "end_ts": at(30 + i)} for i in range(5)]
    conns(spark, late).write.mode("append").parquet(f"{src}/part2")
    _run(spark, f"{src}/*", base)
    S.close_input(spark, f"{base}/clock")
    _run(spark, f"{src}/*", base)
    dest = [a for a in _alerts(spark, base) if a[0] == "destination"]
    assert [a[3] for a in dest] == [10]


def test_late_packets_are_dropped_while_their_epoch_is_open(spark):
    """Two hours of lateness keep the first epoch open throughout; rows are judged one by one, by earlier batches only."""
    base = tempfile.mkdtemp(prefix="stream-late-packets-")
    src = os.path.join(base, "src")
    S.init_clock(spark, f"{base}/clock")

    def run():
        rows = S.packet_stream(spark, f"{src}/*", f"{base}/clock", 1)
        S.start(rows, closed_epochs(S.packet_count_sink(base, 1), base, "2 hours"), f"{base}/checkpoint").awaitTermination()

    # Hours behind: all of the first batch counts. Then 7500 s is the largest time, so rows before 300 s are late.
    batches = [[0, 500, 7500], [299, 300, 301, 7500 + 7200], [7499, 7500, 7501], []]
    other_port = [{"ts": at(9000), "resp_p": 80}]  # advances time all the same, but no further than the second batch
    for i, times in enumerate(batches):
        packets(spark, [{"ts": at(t)} for t in times] + (other_port if i == 2 else [])).coalesce(1).write.parquet(f"{src}/part{i}")
        run()
    S.close_input(spark, f"{base}/clock")
    run()
    dest = {r.window_start.timestamp() - at(0).timestamp(): r.n for r in S.read_alerts(spark, base, S.COUNT_COLUMNS).where(
        "orientation = 'destination'").collect()}
    assert dest == {0: 4, 7200: 3, 14400: 1}


def test_stream_equals_batch_with_lower_thresholds(spark, sf01):
    eq = S.run_stream_equal_sized_alerts(spark, sf01, threshold=4)
    batch = [D.equal_sized(D.read_packet_log(spark, sf01), o, threshold=4).withColumn("orientation", F.lit(o))
             for o in ("destination", "origin")]
    want = batch[0].unionByName(batch[1]).select(*eq.columns)
    assert eq.count() > 0
    assert eq.exceptAll(want).count() == 0 and want.exceptAll(eq).count() == 0
    sim = S.run_stream_similar_sized_alerts(spark, sf01, threshold=12)
    batch = [D.similar_sized(D.read_packet_log(spark, sf01), o, threshold=12).withColumn("orientation", F.lit(o))
             for o in ("destination", "origin")]
    want = batch[0].unionByName(batch[1]).select(*sim.columns)
    assert sim.count() > 0
    assert sim.exceptAll(want).count() == 0 and want.exceptAll(sim).count() == 0


def test_one_stream_per_log_equals_all_batch_detectors(spark, sf01):
    got = S.run_stream_all_detector_alerts(spark, sf01, size_threshold=4)
    want = A.all_detectors(D.read_conn_log(spark, sf01), D.read_packet_log(spark, sf01), size_threshold=4)
    fired = {r.detector for r in got.select("detector").distinct().collect()}
    assert {"equal_sized_dest", "similar_sized_dest", "conn_count_dest", "packet_count_orig"} <= fired
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_ingest_restarts_to_the_same_table(spark, sf01):
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    src = os.path.join(base, "src")
    rows = D.read_conn_log(spark, sf01)
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    a.write.parquet(f"{src}/part1")
    SI.start_conn_ingest(spark, f"{src}/*", f"{base}/table", f"{base}/checkpoint").awaitTermination()
    b.unionByName(a.limit(50)).write.parquet(f"{src}/part2")
    SI.start_conn_ingest(spark, f"{src}/*", f"{base}/table", f"{base}/checkpoint").awaitTermination()
    table = spark.read.parquet(f"{base}/table").select(*CONN_TABLE_COLUMNS)
    assert table.count() == rows.select("uid").distinct().count()
    assert table.select("uid").distinct().count() == table.count()
    assert stream_glob(table_path(sf01, "conn_log")).endswith("conn_log.parque[t]")
