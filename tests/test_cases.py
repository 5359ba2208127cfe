"""Cases made of alerts, logins and labels, on small rows made up for the tests."""

import random

from pyspark.sql import functions as F

from tests.builders import at, conns, packets, responses
from trafficlens.operators.groups import connected_groups
from trafficlens.plans import backfill, ground_truth, incidents, logins
from trafficlens.plans.alerts import ALERT_COLUMNS, all_detectors
from trafficlens.plans.traffic_audit import conn_packet_audit

ALERTS = "detector string, window_start timestamp, window_end timestamp, host string, n long"
LOGINS = "service string, ts timestamp, log_path string, line_no int, id_orig_h string, id_resp_h string, ok boolean"


def test_incident_ends_after_more_than_the_gap(spark):
    times = [0, 3600, 3600, 7800]  # one hour apart, repeated, then an hour and ten minutes later
    alerts = spark.createDataFrame([(f"d{i}", at(t), at(t + 600), "10.9.9.9", 10) for i, t in enumerate(times)], ALERTS)
    traffic = conns(spark, [{"end_ts": at(5), "orig_h": "10.0.0.2"}, {"end_ts": at(3700), "orig_h": "10.0.0.1"},
                            {"end_ts": at(2000), "orig_h": "10.0.0.3"},  # no alert in this epoch
                            {"end_ts": at(7), "orig_h": "10.9.9.9"}])  # connected to itself
    traffic = traffic.union(traffic.limit(1))
    first, second = incidents.incident_report(alerts, traffic).orderBy("first_window").collect()
    assert (first.alerts, first.detectors, first.conns, first.peers, first.top_peer) == (3, ["d0", "d1", "d2"], 3, 3, "10.0.0.1")
    assert (second.alerts, second.conns, second.peers, second.top_peer) == (1, 0, 0, None)


def test_groups_reach_along_long_chains(spark):
    draw = random.Random(5)
    chain = [(1, i, i + 1) for i in range(60)] + [(2, 5, 5), (2, 7, 9), (2, 9, 7)]
    draw.shuffle(chain)
    got = {(r.epoch, r.member): r["first"] for r in connected_groups(
        spark.createDataFrame(chain, "epoch int, a int, b int"), ["epoch"], "a", "b").collect()}
    assert got == {(1, i): 0 for i in range(61)} | {(2, 7): 7, (2, 9): 7}


def test_runs_of_failures_span_hours_and_end_at_a_success(spark):
    outcomes = "FFFSFFFFFFSF"  # one login every 25 minutes
    rows = [("ssh", at(1500 * i), "log", i, f"c{i % 2}", "server", o == "S") for i, o in enumerate(outcomes)]
    rows += [("ftp", at(0), "log", i, "c0", "server", True) for i in range(3)]
    got = {(r.orientation, r.host): r for r in logins.login_failures(spark.createDataFrame(rows, LOGINS)).collect()}
    assert set(got) == {("destination", "server"), ("origin", "c0"), ("origin", "c1")}
    server = got["destination", "server"]
    assert (server.failures, server.successes, server.peers, server.longest_run) == (10, 2, 2, 6)
    assert got["origin", "c0"].longest_run == 5 and got["origin", "c1"].longest_run == 4


def test_audit_lists_connections_that_disagree(spark):
    log = conns(spark, [{"uid": "same", "orig_pkts": 1, "resp_pkts": 0}, {"uid": "more", "orig_pkts": 1, "resp_pkts": 1},
                        {"uid": "gone", "orig_pkts": 2, "resp_pkts": 0}])
    rows = [{"uid": u, "is_orig": o} for u, o in (("same", True), ("more", True), ("more", False), ("more", False), ("new", False))]
    got = sorted(map(tuple, conn_packet_audit(log.union(log), packets(spark, rows)).collect()))
    assert got == [("gone", 2, 0, None, None), ("more", 1, 1, 1, 2), ("new", None, None, 0, 1)]


def test_backfill_equals_a_full_run_and_repeats_change_nothing(spark, tmp_path):
    first = responses(spark, {100 + i: 760 + i for i in range(10)}).union(packets(spark, [{"resp_h": "10.8.8.8"}] * 10))
    later = responses(spark, {50: 800, 109: 5}).union(packets(spark, [{"resp_h": "10.7.7.7", "ts": at(90_000)}] * 12))
    table = str(tmp_path / "alerts")
    backfill.add_packets(first, "first", table)
    changes = backfill.add_packets(later, "later", table)
    dest = {(r.detector, r.host, r["size"]): (r.change, r.old_n, r.new_n) for r in changes.collect() if r.detector.endswith("dest")}
    assert dest["equal_sized_dest", "10.9.9.9", 100] == ("removed", 760, None)  # no longer among the ten largest
    assert dest["equal_sized_dest", "10.9.9.9", 50] == ("added", None, 800)
    assert dest["equal_sized_dest", "10.9.9.9", 109] == ("changed", 769, 774)
    assert dest["packet_count_dest", "10.7.7.7", None] == ("added", None, 12)
    assert not any(host == "10.8.8.8" for _, host, _ in dest)
    want = all_detectors(conns(spark, []), first.union(later)).select(*ALERT_COLUMNS)
    for _ in range(2):
        stored = backfill.read_alert_table(spark, table)
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
        assert backfill.add_packets(later, "later", table).count() == 0


def test_labels_and_thresholds(spark):
    rows = [(1, at(0), "a", "benign"), (2, at(0), "a", "attacker"), (3, at(0), "b", "benign"), (4, at(0), "c", None),
            (5, at(0), "d", "visitor"), (6, at(0), "d", "victim"), (7, at(0), "e", "benign")]
    labels = spark.createDataFrame(rows, "label_id long, epoch_start timestamp, host string, role string")
    truth = {r.host: r.is_attack for r in ground_truth.host_truth(labels).collect()}
    assert truth == {"a": 1, "b": 0, "c": None, "d": 1, "e": 0}
    counts = [("conn_count_dest", at(0), "a", 12), ("conn_count_dest", at(0), "b", 4), ("conn_count_dest", at(0), "d", 7)]
    signals = spark.createDataFrame(counts, "detector string, window_start timestamp, host string, n long")
    examples = ground_truth.labelled_signals(signals, labels)
    assert examples.count() == 4
    tuned = {r.detector: r for r in ground_truth.tune_thresholds(examples).collect()}
    best = tuned["conn_count_dest"]
    assert len(tuned) == 10 and (best.threshold, best.flagged, best.hits, best.f1) == (7, 2, 2, 1.0)
    assert best.default_f1 == 2 / 3 and tuned["short_conn_dest"].threshold is None
    assert ground_truth.tune_thresholds(examples.where("is_attack = 0")).where(F.col("detector") == "conn_count_dest").first().f1 == 0


def test_host_classifier_separates_attacks_on_unseen_hosts(spark, sf01, tmp_path):
    from trafficlens.functions import holdout_flag
    from trafficlens.plans.evaluation import roc_auc
    from trafficlens.plans.model import load_model

    scores = ground_truth.run_train_host_classifier(spark, sf01, str(tmp_path), trees=20).cache()
    assert scores.where(~holdout_flag("host")).count() == 0
    examples = spark.read.parquet(f"{tmp_path}/examples")
    assert scores.count() == examples.where(holdout_flag("host")).count()
    assert roc_auc(scores, "is_attack", "p_attack").first().roc_auc > 0.9
    assert load_model(str(tmp_path)).transform(examples.limit(3)).count() == 3
