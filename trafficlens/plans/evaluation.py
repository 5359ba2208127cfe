"""Classifier evaluation: accuracy, precision-recall and ROC curves and their areas.

Curves are computed from per-score counts: rows are aggregated by distinct
score, cumulative true and false positives are running totals in
descending score order, and each area is a plain sum over curve points,
since a point's predecessor follows from its own cumulative counts minus
its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens import config
from trafficlens.functions import finite
from trafficlens.operators.cumulative import running_totals
from trafficlens.sources.tables import read_flow_records


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct predictions and their share (NULL prediction counts as wrong)."""
    correct = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(correct).alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct finite score, with cumulative counts from the top score down.

    The per-score table (one row per distinct score) is checkpointed once:
    the bucket boundaries, class totals and running totals all read it.
    """
    from trafficlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    scored = df.filter(finite(score)).select(F.col(score).cast("double").alias("threshold"),
                                             F.coalesce(F.col(label).cast("int") == 1, F.lit(False)).alias("_pos"))
    per = scored.groupBy("threshold").agg(F.count_if("_pos").alias("pos"),
                                          F.count_if(~F.col("_pos")).alias("neg")).checkpoint()
    # One row of class totals, attached to every score row through a constant key.
    totals = per.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    cum = running_totals(per, "threshold", ["pos", "neg"])
    return cum.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def pr_points(c: DataFrame) -> DataFrame:
    """Precision-recall points from :func:`score_counts`, plus the start point (recall 0, precision 1)."""
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    points = c.select("threshold",
                      F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
                      F.try_divide(tp.cast("double"), F.col("P").cast("double")).alias("recall"))
    start = c.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return points.unionByName(start)


def roc_points(c: DataFrame, undefined_as_zero: bool = False) -> DataFrame:
    """ROC points from :func:`score_counts`, plus the start point (0, 0)."""

    def rate(num, den):
        r = F.try_divide(num.cast("double"), den.cast("double"))
        return F.coalesce(r, F.lit(0.0)) if undefined_as_zero else r

    points = c.select("threshold", rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
                      rate(F.col("cum_pos"), F.col("P")).alias("tpr"))
    start = c.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return points.unionByName(start)


def pr_area(c: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall curve of :func:`score_counts` output."""
    tp, fp, P = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double"), F.col("P").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    area = (F.try_divide(tp, P) - F.try_divide(tp0, P)) * (prec + prec0) / 2
    return c.agg(F.sum(area).alias("pr_auc"), (F.count(F.lit(1)) + 1).alias("points"))


def roc_area(c: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve of :func:`score_counts` output; NULL without both classes."""
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    area = (F.try_divide(fp, N) - F.try_divide(fp0, N)) * (F.try_divide(tp, P) + F.try_divide(tp0, P)) / 2
    return c.agg(F.sum(area).alias("roc_auc"), (F.count(F.lit(1)) + 1).alias("points"))


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, plus the start point (recall 0, precision 1)."""
    return pr_points(score_counts(df, label, score))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", undefined_as_zero: bool = False) -> DataFrame:
    """False- and true-positive rates at every distinct score, plus the start point (0, 0)."""
    return roc_points(score_counts(df, label, score), undefined_as_zero)


def pr_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the precision-recall curve, from (recall 0, precision 1)."""
    return pr_area(score_counts(df, label, score))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve from (0, 0); NULL without positives or negatives."""
    return roc_area(score_counts(df, label, score))


def empty_auc(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(name, T.DoubleType()),
                                                   T.StructField("points", T.LongType())]))


# Jobs over flow_records: a plain score column against the brute-force label.

def _scored_flows(spark: SparkSession, data_dir: str, score: str, label: str) -> DataFrame:
    flows = read_flow_records(spark, data_dir)
    truth = F.coalesce((F.col("label") == F.lit(label)).cast("int"), F.lit(0))
    return flows.select(truth.alias("truth"), F.col(score).cast("double").alias("score"))


def run_accuracy(spark: SparkSession, data_dir: str, score: str = "fwd_pkts", cut: float = 12,
                 label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Share of flows whose score-threshold prediction matches the brute-force label."""
    s = _scored_flows(spark, data_dir, score, label)
    pred = F.coalesce((F.col("score") >= F.lit(cut)).cast("int"), F.lit(0))
    return accuracy(s.withColumn("pred", pred), "truth", "pred")


def run_pr_curve(spark: SparkSession, data_dir: str, score: str = "fwd_pkts",
                 label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Precision and recall of brute-force detection at every distinct score."""
    return pr_curve(_scored_flows(spark, data_dir, score, label), "truth", "score")


def run_roc_curve(spark: SparkSession, data_dir: str, score: str = "fwd_pkts", label: str = config.BRUTE_FORCE_LABEL,
                  undefined_as_zero: bool = False) -> DataFrame:
    """False- and true-positive rates of brute-force detection at every distinct score."""
    return roc_curve(_scored_flows(spark, data_dir, score, label), "truth", "score", undefined_as_zero)


def run_pr_auc(spark: SparkSession, data_dir: str, score: str = "fwd_pkts",
               label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Trapezoid area under the precision-recall curve."""
    return pr_auc(_scored_flows(spark, data_dir, score, label), "truth", "score")


def run_roc_auc(spark: SparkSession, data_dir: str, score: str = "fwd_pkts",
                label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Trapezoid area under the ROC curve."""
    return roc_auc(_scored_flows(spark, data_dir, score, label), "truth", "score")


# Reference SQL (DuckDB) at the defaults: score fwd_pkts, brute-force label.
_COUNTS_SQL = """
WITH s AS (SELECT CAST(fwd_pkts AS DOUBLE) AS v,
                  coalesce(label = 'Web Attack � Brute Force', false) AS pos
           FROM flow_records WHERE fwd_pkts IS NOT NULL AND isfinite(CAST(fwd_pkts AS DOUBLE))),
t AS (SELECT count(*) FILTER (WHERE pos) AS P, count(*) FILTER (WHERE NOT pos) AS N FROM s),
g AS (SELECT v, count(*) FILTER (WHERE pos) AS pos, count(*) FILTER (WHERE NOT pos) AS neg FROM s GROUP BY v),
c AS (SELECT v, pos, neg, sum(pos) OVER (ORDER BY v DESC) AS tp, sum(neg) OVER (ORDER BY v DESC) AS fp FROM g)
"""

ACCURACY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE coalesce(label = 'Web Attack � Brute Force', false)
                              = coalesce(fwd_pkts >= 12, false)) AS correct,
       correct / rows AS accuracy
FROM flow_records
"""
PR_CURVE_SQL = _COUNTS_SQL + """
SELECT v AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c, t
UNION ALL SELECT NULL, 1.0, 0.0
"""
ROC_CURVE_SQL = _COUNTS_SQL + """
SELECT v AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM c, t
UNION ALL SELECT NULL, 0.0, 0.0
"""
PR_AUC_SQL = _COUNTS_SQL + """,
p AS (SELECT 0 AS o, 0.0 AS r, 1.0 AS pr UNION ALL
      SELECT row_number() OVER (ORDER BY v DESC), tp / P, tp / (tp + fp) FROM c, t),
l AS (SELECT r, pr, lag(r) OVER (ORDER BY o) AS r0, lag(pr) OVER (ORDER BY o) AS pr0 FROM p)
SELECT sum((r - r0) * (pr + pr0) / 2) AS pr_auc, count(*) AS points FROM l
"""
ROC_AUC_SQL = _COUNTS_SQL + """,
p AS (SELECT 0 AS o, 0.0 AS x, 0.0 AS y UNION ALL
      SELECT row_number() OVER (ORDER BY v DESC), fp / N, tp / P FROM c, t),
l AS (SELECT x, y, lag(x) OVER (ORDER BY o) AS x0, lag(y) OVER (ORDER BY o) AS y0 FROM p)
SELECT sum((x - x0) * (y + y0) / 2) AS roc_auc, count(*) AS points FROM l
"""
