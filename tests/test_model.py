"""Model invariants: split, persistence, quality above the majority class, one-class training."""

import os
import tempfile

from pyspark.sql import functions as F

from trafficlens.plans import model as M
from trafficlens.plans.evaluation import roc_auc
from trafficlens.plans.features import flow_features_all_labels
from trafficlens.sources.tables import read_flow_records


def test_split_is_disjoint_complete_and_stable(spark, sf01):
    flows = read_flow_records(spark, sf01).select("flow_id")
    a = M.split_train_test(flows)
    b = M.split_train_test(flows.repartition(5).orderBy(F.rand(3)))
    assert a.count() == flows.count()
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("holdout").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_training_beats_majority_and_survives_reload(spark, sf01):
    feats = flow_features_all_labels(read_flow_records(spark, sf01))
    model, preds, pipeline = M.train_holdout(feats, trees=20)
    acc, majority = preds.agg(F.avg((F.col("prediction") == F.col("is_attack")).cast("double")),
                              F.avg("is_attack")).first()
    assert acc >= max(majority, 1 - majority)
    assert roc_auc(preds, "is_attack", "p_attack").first().roc_auc > 0.5
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    M.save_model(model, path, pipeline)
    again = M.load_model(path)
    holdout = M.split_train_test(M.with_label_value(feats)).filter("holdout")
    x = M.scored(model, holdout).alias("x").join(M.scored(again, holdout).alias("y"), "flow_id")
    assert x.filter((F.col("x.prediction") != F.col("y.prediction")) | (F.col("x.p_attack") != F.col("y.p_attack"))
                    ).count() == 0
    refit = M.load_settings(path).fit(M.with_label_value(feats.filter(F.col("capture_day") == "thu")))
    assert refit.transform(M.with_label_value(feats.limit(5))).count() == 5


def test_missing_model_fails_clearly(spark):
    try:
        M.load_model(os.path.join(tempfile.mkdtemp(prefix="none-"), "absent"))
    except FileNotFoundError as exc:
        assert "no saved flow classifier" in str(exc)
    else:
        raise AssertionError("absent model loaded")


def test_label_encoding_is_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("benign",), ("b",), ("Web Attack – Brute Force",)], "label string")
    got = [(r.label, r.label_index, r.rows) for r in M.encode_labels(df).orderBy("label_index").collect()]
    assert got == [("B", 0, 1), ("Web Attack – Brute Force", 1, 1), ("b", 2, 2), ("benign", 3, 1)]


def test_forest_does_not_depend_on_input_partitions(spark, sf001):
    from trafficlens.plans import model as M
    from trafficlens.plans.features import flow_features_all_labels
    from trafficlens.session import ensure_checkpoint_dir
    from trafficlens.sources.tables import read_flow_records

    ensure_checkpoint_dir(spark)
    features = flow_features_all_labels(read_flow_records(spark, sf001))
    scores = [{r.flow_id: r.p_attack for r in M.train_holdout(M.spread(features.repartition(n)))[1].collect()}
              for n in (2, 7)]
    assert scores[0] and scores[0] == scores[1]


def test_full_model_scores_its_own_rows(spark, sf001):
    flows = read_flow_records(spark, sf001)
    preds = M.run_train_full_model(spark, sf001, trees=10)
    complete = flow_features_all_labels(flows).dropna(subset=M.FEATURES[:4])
    assert preds.columns == ["flow_id", "is_attack", "prediction"] and preds.count() == complete.count()
    right, majority = preds.agg(F.avg((F.col("prediction") == F.col("is_attack")).cast("int")), F.avg(1 - F.col("is_attack"))).first()
    assert right >= max(majority, 1 - majority)


def test_attack_only_model_sees_one_class(spark, sf01):
    r = M.run_train_attack_only_model(spark, sf01, trees=3).first()
    attacks = read_flow_records(spark, sf01).where(F.col("label") == M.config.BRUTE_FORCE_LABEL).count()
    assert (r.n_train + r.n_holdout, r.accuracy, r.classes) == (attacks, 1.0, 1)


def test_saved_model_predicts_every_flow_or_complete_ones_only(spark, sf001, tmp_path):
    holdout = M.run_train_holdout_model(spark, sf001, str(tmp_path), trees=10)
    report = spark.read.json(f"{tmp_path}/holdout_report").first()
    accuracy = holdout.agg(F.avg((F.col("prediction") == F.col("is_attack")).cast("int"))).first()[0]
    assert report.accuracy == round(accuracy, 2)
    flows = read_flow_records(spark, sf001)
    every = M.run_predict_flows(spark, sf001, str(tmp_path), output=str(tmp_path / "every"))
    assert every.count() == flows.count()
    # The saved model gives held-out flows the scores that it had before.
    assert holdout.join(every.withColumnRenamed("p_attack", "again"), "flow_id").where("p_attack != again").count() == 0
    complete = M.run_predict_flows(spark, sf001, str(tmp_path), missing="drop", output=str(tmp_path / "complete"))
    assert complete.count() == flow_features_all_labels(flows).dropna(subset=M.FEATURES).count()


def test_areas_of_a_model_on_another_capture(spark, sf01):
    rows = {r.variant: r for r in M.run_cross_dataset_eval(spark, sf01, trees=10).collect()}
    flows = read_flow_records(spark, sf01)
    sizes = [flows.where(F.col("capture_day") == day).count() for day in ("thu", "fri")]
    assert [rows["raw"].n_train, rows["raw"].n_test] == sizes
    assert rows["clean"].n_train <= sizes[0] and rows["clean"].n_test <= sizes[1]
    assert all(0.5 < r.roc_auc <= 1 and 0 <= r.pr_auc <= 1 for r in rows.values())


def test_logged_traffic_is_classified(spark, sf001, tmp_path):
    from trafficlens.plans.traffic_flows import FLOW_KEY, packets_to_flows, run_classify_traffic
    from trafficlens.sources.tables import read_packet_log

    M.run_train_holdout_model(spark, sf001, str(tmp_path / "model"), trees=10)
    scores = run_classify_traffic(spark, sf001, str(tmp_path / "model"), str(tmp_path / "out"))
    flows = packets_to_flows(read_packet_log(spark, sf001))
    assert scores.select(FLOW_KEY).exceptAll(flows.select(FLOW_KEY)).count() == 0 and scores.count() == flows.count()
    assert scores.where((F.col("p_attack") > 0.5) != (F.col("prediction") == 1)).where("p_attack != 0.5").count() == 0
