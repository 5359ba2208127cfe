"""Hand-worked boundary cases of the filters, detectors, features and evaluation."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import at, conns, flows, packets, responses
from trafficlens.operators import filters as flt
from trafficlens.operators.epochs import epoch_counts
from trafficlens.plans import detectors as D
from trafficlens.plans import evaluation as E
from trafficlens.plans import features as X
from trafficlens.plans.model import MeanImputer


def test_conn_count_needs_ten(spark):
    nine = conns(spark, [{} for _ in range(9)])
    ten = conns(spark, [{} for _ in range(10)])
    assert D.conn_count(nine).count() == 0
    rows = D.conn_count(ten).collect()
    assert [(r.host, r.n) for r in rows] == [("10.9.9.9", 10)]


def test_repeated_rows_count_once(spark):
    df = conns(spark, [{} for _ in range(9)])
    doubled = df.unionByName(df.limit(3))
    assert D.conn_count(doubled).count() == 0


def test_ten_clients_one_server(spark):
    df = conns(spark, [{"orig_h": f"10.0.0.{i}"} for i in range(10)])
    assert D.conn_count(df, "destination").count() == 1
    assert D.conn_count(df, "origin").count() == 0


def test_epoch_boundary_is_half_open(spark):
    # 12:10:00 starts the next epoch.
    rows = [{"end_ts": at(599.999999)} for _ in range(5)] + [{"end_ts": at(600)} for _ in range(5)]
    counts = epoch_counts(conns(spark, rows), "resp_h", "end_ts").orderBy("window_start").collect()
    assert [r.n for r in counts] == [5, 5]
    assert counts[0].window_end == counts[1].window_start


def test_service_filter_drops_lookalikes(spark):
    df = conns(spark, [{"proto": "udp"}, {"resp_p": 80}, {"orig_p": 443, "resp_p": 5000}, {"proto": "TCP"}])
    assert flt.filter_service(df).count() == 0


def test_payload_size_filter(spark):
    df = packets(spark, [{"payload_len": v} for v in (0, 1, 16405, 16406, 16407)])
    assert sorted(r.payload_len for r in flt.filter_payload_sizes(df).collect()) == [1, 16405, 16407]


def test_short_connection_limit_inclusive(spark):
    df = conns(spark, [{"duration_us": 1_000_000}, {"duration_us": 1_000_001}, {"duration_us": None}])
    assert [r.duration_us for r in flt.filter_short_conns(df).collect()] == [1_000_000]


def test_packet_count_counts_both_directions_and_empty(spark):
    df = packets(spark, [{"is_orig": i % 2 == 0, "payload_len": 0} for i in range(10)])
    for orientation in ("destination", "origin"):
        assert [r.n for r in D.packet_count(df, orientation).collect()] == [10]


def test_equal_sized_one_alert_per_size(spark):
    rows = D.equal_sized(responses(spark, {1430: 750, 1460: 749})).collect()
    assert [(r.size, r.n, r.epsilon) for r in rows] == [(1430, 750, 0)]


def test_equal_sized_keeps_ten_smallest_of_ties(spark):
    hist = {100 + i: 750 for i in range(11)}
    rows = D.equal_sized(responses(spark, hist), "origin").collect()
    assert sorted(r.size for r in rows) == [100 + i for i in range(10)]


@pytest.mark.parametrize("hist,expected", [
    ({100: 250, 200: 250, 300: 250}, [(200, 750, 3)]),
    ({100: 375, 201: 375}, []),
    ({50: 1, 1430: 2885}, [(1430, 2885, 1)]),
    ({100: 1, 150: 400}, []),
])
def test_similar_sized_bands(spark, hist, expected):
    rows = D.similar_sized(responses(spark, hist)).collect()
    assert [(r.size, r.n, r.n_sizes) for r in rows] == expected


def test_size_detectors_ignore_requests_and_other_ports(spark):
    df = responses(spark, {1430: 800}, is_orig=True).unionByName(responses(spark, {1430: 800}, resp_p=8443))
    assert D.equal_sized(df).count() == 0 and D.similar_sized(df).count() == 0


def test_feature_floor_division(spark):
    df = flows(spark, [{"bwd_pkts": v} for v in (9, 10, -7, None)])
    got = [r.equal_sized for r in X.feat_equal_sized(df).orderBy("flow_id").collect()]
    assert got == [0, 1, -1, None]


def test_short_conns_only_on_short_rows(spark):
    df = flows(spark, [{"flow_duration": d} for d in (199, 199, 200)])
    got = [r.short_conns for r in X.feat_short_conns(df).orderBy("flow_id").collect()]
    assert got == [2, 2, None]


def test_null_port_gives_null_features(spark):
    df = flows(spark, [{"dst_port": None, "flow_duration": 10}, {"dst_port": 80}])
    r = X.flow_features(df).filter(F.col("flow_id") == 0).first()
    assert (r.tcp_conns, r.tcp_pkts, r.short_conns) == (None, None, None)


def test_similar_sized_counts_rows_with_backward_packets(spark):
    df = flows(spark, [{"fwd_bytes": 5, "bwd_pkts": None}] + [{"fwd_bytes": 5} for _ in range(10)])
    got = {r.flow_id: r.similar_sized for r in X.feat_similar_sized(df).collect()}
    assert set(got.values()) == {1}


def test_nonfinite_filters(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, float("nan")), (None, float("inf"))], "a double, b double")
    assert flt.drop_any_nonfinite(df, ["a", "b"]).count() == 1
    assert flt.drop_all_nonfinite(df, ["a", "b"]).count() == 2


def test_mean_imputation_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    model = MeanImputer(inputCols=["x"]).fit(df)
    assert [r.x for r in model.transform(df).collect()] == [1.0, 2.0, 1.5]


def test_mean_imputation_of_empty_column_is_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "x long")
    assert [r.x for r in MeanImputer(inputCols=["x"]).fit(df).transform(df).collect()] == [0.0, 0.0]


def test_curve_areas_on_equal_scores(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.5), (0, 0.5), (0, 0.5)], "label int, score double")
    assert math.isclose(E.pr_auc(df).first().pr_auc, 0.75)
    assert math.isclose(E.roc_auc(df).first().roc_auc, 0.5)


def test_undefined_false_positive_rate(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.2)], "label int, score double")
    raw = [r.fpr for r in E.roc_curve(df).filter(F.col("threshold").isNotNull()).collect()]
    zero = [r.fpr for r in E.roc_curve(df, undefined_as_zero=True).filter(F.col("threshold").isNotNull()).collect()]
    assert raw == [None, None] and zero == [0.0, 0.0]
    assert E.roc_auc(df).first().roc_auc is None


def test_epoch_timeline_fills_quiet_epochs_with_zero(spark):
    from trafficlens.plans import alerts as A

    # Ten connections to one server in the first epoch, nothing in the second,
    # a lone connection in the third; packets repeat two sizes in the first epoch.
    # The second epoch has no traffic at all, so it has no grid rows.
    c = conns(spark, [{"uid": f"a{i}", "orig_p": 40000 + i} for i in range(10)] + [{"uid": "z", "end_ts": at(1300)}])
    p = responses(spark, {700: 3, 900: 3})
    alerts = A.all_detectors(c, p, count_threshold=3, size_threshold=3)
    timeline = A.alert_epoch_timeline(alerts, A.traffic_epochs(c, p), list(D.DETECTORS))
    rows = timeline.select("detector", F.unix_micros("window_start").alias("us"), "alerts", "hosts").collect()
    assert len(rows) == 2 * len(D.DETECTORS)
    t0 = int(at(0).timestamp()) * 1_000_000
    by = {(r.detector, (r.us - t0) // 1_000_000): (r.alerts, r.hosts) for r in rows}
    assert by[("conn_count_dest", 0)] == (1, 1)
    assert by[("equal_sized_dest", 0)] == (2, 1)
    assert ("conn_count_dest", 600) not in by
    assert by[("conn_count_dest", 1200)] == (0, 0)
    # A stray far-future stamp adds one epoch, not the years in between.
    stray = c.unionByName(conns(spark, [{"uid": "far", "end_ts": at(10 * 365 * 86400)}]))
    assert A.traffic_epochs(stray, p).count() == 3
    empty = A.alert_epoch_timeline(alerts.limit(0), A.traffic_epochs(c.limit(0), p.limit(0)), list(D.DETECTORS))
    assert empty.count() == 0
