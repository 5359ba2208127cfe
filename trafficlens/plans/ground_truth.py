"""Detectors measured against labelled hosts: precision, the best thresholds, and a classifier of all signals.

A label says what a host was in an epoch: ``attacker``, ``victim`` or
``benign``. A host with several labels in an epoch counts as an attack if
any of them is one of the first two, whichever way a detector looks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import holdout_flag
from trafficlens.plans.alerts import ALL_DETECTORS_SQL, all_detectors
from trafficlens.plans.detectors import DETECTORS, detector_sql
from trafficlens.plans.model import forest_pipeline, save_model, scored, spread, with_label_value
from trafficlens.session import ensure_checkpoint_dir, run_dir
from trafficlens.sources.tables import read_all_packets, read_conn_log, read_host_labels

ATTACK_ROLES, HARMLESS_ROLE = ("attacker", "victim"), "benign"
EXAMPLE = ["window_start", "host"]
SIZE_DETECTORS = ("equal_sized", "similar_sized")


def host_truth(labels: DataFrame) -> DataFrame:
    """``is_attack`` of every labelled host and epoch: 1, 0, or NULL if no label says."""
    attack, harmless = F.col("role").isin(*ATTACK_ROLES), F.col("role") == HARMLESS_ROLE
    return labels.groupBy(F.col("epoch_start").alias("window_start"), "host").agg(
        F.max(F.when(attack, 1).when(harmless, 0)).alias("is_attack"))


def _every_detector(spark: SparkSession) -> DataFrame:
    rows = [(d, config.SIZE_THRESHOLD if d.startswith(SIZE_DETECTORS) else config.COUNT_THRESHOLD) for d in DETECTORS]
    return F.broadcast(spark.createDataFrame(rows, "detector string, usual long"))


def detector_precision(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """For each of the ten detectors: its alerts, how many were right or wrong, and the share of right ones.

    An alert is a distinct epoch and host, however many sizes are reported
    for it. Alerts on hosts without a usable label are counted apart.
    """
    judged = alerts.select("detector", *EXAMPLE).distinct().join(host_truth(labels), EXAMPLE, "left")
    counts = judged.groupBy("detector").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("is_attack") == 1).alias("true_alerts"),
        F.count_if(F.col("is_attack") == 0).alias("false_alerts"), F.count_if(F.col("is_attack").isNull()).alias("unlabelled"))
    names = ["alerts", "true_alerts", "false_alerts", "unlabelled"]
    rows = _every_detector(alerts.sparkSession).join(counts, "detector", "left").select(
        "detector", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
    known = F.col("true_alerts") + F.col("false_alerts")
    return rows.withColumn("precision", F.when(known > 0, F.col("true_alerts") / known))


def run_detector_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of all detectors at their defaults, over both sensors' packets."""
    alerts = all_detectors(read_conn_log(spark, data_dir), read_all_packets(spark, data_dir))
    return detector_precision(alerts, read_host_labels(spark, data_dir))


def host_signals(conns: DataFrame, packets: DataFrame) -> DataFrame:
    """Each detector's count for every epoch and host with traffic, whatever its threshold: ``detector``, ``n``.

    Of several sizes, the largest count is taken.
    """
    seen = all_detectors(conns, packets, count_threshold=1, size_threshold=1)
    return seen.groupBy("detector", *EXAMPLE).agg(F.max("n").alias("n"))


def labelled_signals(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """Every host and epoch with a usable label, ``is_attack`` and a column for each detector's count (0 if none)."""
    truth = host_truth(labels).where(F.col("is_attack").isNotNull())
    wide = signals.join(truth.select(*EXAMPLE), EXAMPLE, "left_semi").groupBy(*EXAMPLE).pivot(
        "detector", list(DETECTORS)).agg(F.first("n"))
    return truth.join(wide, EXAMPLE, "left").fillna(0, list(DETECTORS)).select(*EXAMPLE, "is_attack", *DETECTORS)


def tune_thresholds(examples: DataFrame) -> DataFrame:
    """For each detector, the threshold whose flagged examples have the best F1 score, and that of its default.

    Only counts that occur above 0 are tried; ties go to the largest. Flags and hits
    at each count are running totals over the distinct counts, not over the examples.
    """
    detectors = _every_detector(examples.sparkSession)
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), F.col(d).alias("n")) for d in DETECTORS]))
    counts = (examples.select(each.alias("s"), "is_attack").groupBy("s.detector", "s.n")
              .agg(F.count(F.lit(1)).alias("examples"), F.sum("is_attack").alias("attacks")))
    down = Window.partitionBy("detector").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("detector")
    steps = counts.select("detector", "n", F.sum("examples").over(down).alias("flagged"), F.sum("attacks").over(down).alias("hits"),
                          F.sum("attacks").over(whole).alias("attacks"))
    steps = steps.withColumn("f1", 2 * F.col("hits") / (F.col("flagged") + F.col("attacks"))).join(detectors, "detector")
    best = F.max_by(F.struct("n", "flagged", "hits", "f1"), F.when(F.col("n") > 0, F.struct("f1", "n")))
    # The default flags what the smallest count at or above it does, or nothing.
    usual = F.min_by("f1", F.when(F.col("n") >= F.col("usual"), F.col("n")))
    found = steps.groupBy("detector").agg(best.alias("b"), usual.alias("usual_f1"), F.max("attacks").alias("attacks"))
    none = F.when(F.col("attacks") > 0, F.lit(0.0))
    return detectors.join(found, "detector", "left").select(
        "detector", F.col("b.n").alias("threshold"), "b.flagged", "b.hits", "b.f1", F.coalesce("usual_f1", none).alias("default_f1"))


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    signals = host_signals(read_conn_log(spark, data_dir), read_all_packets(spark, data_dir))
    return labelled_signals(signals, read_host_labels(spark, data_dir))


def run_tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best threshold of every detector over all labelled hosts."""
    return tune_thresholds(_read_examples(spark, data_dir))


def run_train_host_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, **forest) -> DataFrame:
    """Learn to weigh all ten signals from labelled hosts, and score hosts that took no part in training.

    Writes the examples to ``<out_dir>/examples`` and the model beside them.
    All epochs of a host are on the same side of the split.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or run_dir(spark, "host_classifier")
    _read_examples(spark, data_dir).write.mode("overwrite").parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples").withColumn("holdout", holdout_flag("host"))
    train = examples.where(~F.col("holdout"))
    if train.isEmpty():
        raise ValueError("no labelled hosts to learn from")
    pipeline = forest_pipeline(list(DETECTORS), impute=False, **forest)
    model = pipeline.fit(with_label_value(spread(train, *EXAMPLE)))
    save_model(model, out, pipeline)
    return scored(model, examples.where("holdout"), [*EXAMPLE, "is_attack"])


# Reference SQL (DuckDB). Packets of both sensors stand in for the packet log.
BOTH_SENSORS_SQL = "packet_log AS (SELECT * FROM main.packet_log UNION ALL SELECT * FROM burst_packets)"

TRUTH_SQL = """
SELECT epoch_start AS window_start, host, max(CASE WHEN role IN ('attacker', 'victim') THEN 1 WHEN role = 'benign' THEN 0 END) AS is_attack
FROM host_labels GROUP BY ALL
"""

_DETECTORS_SQL = ", ".join(f"('{d}', {config.SIZE_THRESHOLD if d.startswith(SIZE_DETECTORS) else config.COUNT_THRESHOLD})" for d in DETECTORS)

DETECTOR_PRECISION_SQL = f"""
WITH {BOTH_SENSORS_SQL},
a AS (SELECT DISTINCT detector, window_start, host FROM ({ALL_DETECTORS_SQL})),
t AS ({TRUTH_SQL}),
d AS (SELECT * FROM (VALUES {_DETECTORS_SQL}) v(detector, usual))
SELECT d.detector, count(a.host) AS alerts, count(*) FILTER (WHERE is_attack = 1) AS true_alerts,
       count(*) FILTER (WHERE is_attack = 0) AS false_alerts,
       count(a.host) FILTER (WHERE is_attack IS NULL) AS unlabelled,
       CASE WHEN count(is_attack) > 0 THEN count(*) FILTER (WHERE is_attack = 1) / count(is_attack) END AS precision
FROM d LEFT JOIN a ON a.detector = d.detector LEFT JOIN t ON t.window_start = a.window_start AND t.host = a.host
GROUP BY d.detector
"""


def _signals_sql() -> str:
    """Each detector's count without its threshold."""
    parts = []
    for name in DETECTORS:
        sql = detector_sql(name).replace("HAVING count(*) >= 10", "").replace("AND n >= 750", "").replace("WHERE n >= 750", "")
        parts.append(f"SELECT '{name}' AS detector, window_start, host, max(n) AS n FROM ({sql}) GROUP BY window_start, host")
    return "\nUNION ALL\n".join(parts)


TUNE_THRESHOLDS_SQL = f"""
WITH {BOTH_SENSORS_SQL},
s AS ({_signals_sql()}),
t AS (SELECT * FROM ({TRUTH_SQL}) WHERE is_attack IS NOT NULL),
d AS (SELECT * FROM (VALUES {_DETECTORS_SQL}) v(detector, usual)),
x AS (SELECT d.detector, d.usual, t.is_attack, coalesce(s.n, 0) AS n
      FROM t CROSS JOIN d LEFT JOIN s ON s.detector = d.detector AND s.window_start = t.window_start AND s.host = t.host),
c AS (SELECT DISTINCT detector, n AS threshold FROM x WHERE n > 0 UNION SELECT detector, usual FROM d),
f AS (SELECT c.detector, c.threshold, count(*) FILTER (WHERE n >= threshold) AS flagged,
             count(*) FILTER (WHERE n >= threshold AND is_attack = 1) AS hits,
             2 * count(*) FILTER (WHERE n >= threshold AND is_attack = 1)
               / nullif(count(*) FILTER (WHERE n >= threshold) + count(*) FILTER (WHERE is_attack = 1), 0) AS f1,
             count(*) FILTER (WHERE n = threshold) > 0 AS occurs
      FROM c JOIN x ON x.detector = c.detector GROUP BY c.detector, c.threshold),
r AS (SELECT *, row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, threshold DESC) AS place FROM f WHERE occurs)
SELECT d.detector, r.threshold, r.flagged, r.hits, r.f1, u.f1 AS default_f1
FROM d LEFT JOIN r ON r.detector = d.detector AND r.place = 1 LEFT JOIN f u ON u.detector = d.detector AND u.threshold = d.usual
"""
