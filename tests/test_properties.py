"""Laws of the detectors on generated traffic: subset relations, monotone thresholds,
independence from row order and partitioning, and exact size counts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, conns, packets
from trafficlens.operators.filters import size_candidates
from trafficlens.operators.sizes import size_histogram
from trafficlens.plans import detectors as D

HOSTS = ["10.0.0.1", "10.0.0.2", "fe80::1", "FE80::1"]
packet_rows = st.lists(st.tuples(st.sampled_from(HOSTS), st.sampled_from(HOSTS), st.integers(0, 1500),
                                 st.sampled_from([0, 1, 300, 700, 1430, 1460, 1500, 16406, 16407]),
                                 st.booleans()), min_size=1, max_size=120)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _packets(spark, rows):
    return packets(spark, [dict(orig_h=o, resp_h=r, ts=at(t), payload_len=n, is_orig=io) for o, r, t, n, io in rows])


def _keys(df):
    return {(r.window_start, r.host) for r in df.select("window_start", "host").collect()}


@SETTINGS
@given(rows=packet_rows, threshold=st.integers(1, 8))
def test_equal_hosts_within_similar_hosts(spark, rows, threshold):
    df = _packets(spark, rows)
    for orientation in ("destination", "origin"):
        eq = D.equal_sized(df, orientation, threshold=threshold)
        sim = D.similar_sized(df, orientation, threshold=threshold)
        assert _keys(eq) <= _keys(sim)


@SETTINGS
@given(rows=packet_rows, threshold=st.integers(1, 6))
def test_order_partitioning_and_thresholds(spark, rows, threshold):
    df = _packets(spark, rows)
    shuffled = df.repartition(3).orderBy(F.rand(11))
    for fn in (D.equal_sized, D.similar_sized, D.packet_count):
        a = fn(df, threshold=threshold)
        b = fn(shuffled, threshold=threshold)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        higher = fn(df, threshold=threshold + 1)
        assert higher.exceptAll(a).count() == 0


@SETTINGS
@given(hosts=st.lists(st.tuples(st.sampled_from(HOSTS), st.integers(0, 1500), st.integers(0, 3_000_000)),
                      min_size=1, max_size=80))
def test_short_hosts_within_connection_hosts(spark, hosts):
    df = conns(spark, [dict(orig_h=h, end_ts=at(t), duration_us=d) for h, t, d in hosts])
    for orientation in ("destination", "origin"):
        assert _keys(D.short_conn(df, orientation, threshold=2)) <= _keys(D.conn_count(df, orientation, threshold=2))


@SETTINGS
@given(rows=packet_rows)
def test_size_counts_are_exact(spark, rows):
    df = _packets(spark, rows).repartition(2)
    found = D.equal_sized(df, threshold=1)
    hist = size_histogram(size_candidates(df), "resp_h").withColumnRenamed("n", "c")
    j = found.join(hist, ["window_start", "window_end", "host", "size"], "left")
    assert j.filter(~F.col("n").eqNullSafe(F.col("c")) | (F.col("epsilon") != 0)).count() == 0


def test_no_size_is_lost(spark):
    df = _packets(spark, [(HOSTS[0], HOSTS[1], 0, size, False) for size in (300, 300, 300, 700, 700, 1430)])
    got = D.equal_sized(df, threshold=1).collect()
    assert sorted((r["size"], r.n, r.epsilon) for r in got) == [(300, 3, 0), (700, 2, 0), (1430, 1, 0)]
