"""The brute-force flow classifier: split, imputation, label encoding, random
forest training, persistence, refits and scoring.

The fitted model is one MLlib ``PipelineModel``: mean imputation (with the
training means inside), feature assembly and the forest, so a saved model
carries its imputation and its feature list. The unfitted ``Pipeline`` is
saved beside it, so a later job can refit the same settings on new rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import finite, holdout_flag
from trafficlens.operators.filters import FEATURES, drop_any_nonfinite
from trafficlens.plans.features import flow_features, flow_features_all_labels
from trafficlens.session import ensure_checkpoint_dir, run_dir
from trafficlens.sources.tables import read_flow_records

log = logging.getLogger(__name__)

LEAST_PARTITIONS, ROWS_PER_PARTITION = 16, 1_000_000


class _MeanParams(HasInputCols):
    means = Param(Params._dummy(), "means", "fill value per input column", TypeConverters.toListFloat)


class MeanImputerModel(Model, _MeanParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL, NaN and infinite values with the learned column means (as doubles)."""

    @keyword_only
    def __init__(self, inputCols=None, means=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        fills = self.getOrDefault(self.means)
        out = dataset
        for c, m in zip(cols, fills):
            out = out.withColumn(c, F.when(finite(c), F.col(c).cast("double")).otherwise(F.lit(float(m))))
        return out


class MeanImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's mean over its finite values (0 when there are none).

    Unlike a mean over the raw column, integers are not truncated,
    infinities do not leak into the mean and an all-missing column does
    not fail. The fit is one aggregate.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        cols = self.getOrDefault(self.inputCols)
        aggs = [F.avg(F.when(finite(c), F.col(c).cast("double"))).alias(c) for c in cols]
        row = dataset.agg(*aggs).first()
        means = [float(row[c]) if row[c] is not None else 0.0 for c in cols]
        return MeanImputerModel(inputCols=cols, means=means)


def forest_pipeline(features: Sequence[str] = FEATURES, label: str = "is_attack", impute: bool = True,
                    trees: int = config.FOREST_TREES, seed: int = config.FOREST_SEED,
                    max_depth: int = config.FOREST_MAX_DEPTH) -> Pipeline:
    """The unfitted classifier: [mean imputation], feature vector, seeded random forest."""
    stages = [MeanImputer(inputCols=list(features))] if impute else []
    stages.append(VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"))
    # More memory per tree-growing pass lets each pass split more nodes: fewer passes over the data.
    stages.append(RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, seed=seed,
                                         maxDepth=max_depth, featureSubsetStrategy="sqrt", maxMemoryInMB=1024))
    return Pipeline(stages=stages)


def with_label_value(df: DataFrame, label: str = "is_attack") -> DataFrame:
    return df.withColumn(label, F.col(label).cast("double"))


def scored(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("flow_id",)) -> DataFrame:
    """Predictions (0/1) and the probability of class 1 (0 when the model saw one class)."""
    out = model.transform(df)
    prob = vector_to_array("probability")
    p1 = F.when(F.size(prob) > 1, prob[1]).otherwise(F.lit(0.0))
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"), p1.alias("p_attack"))


def split_train_test(df: DataFrame, key: str = "flow_id", seed: int = config.SPLIT_SEED,
                     percent: int = config.TEST_PERCENT) -> DataFrame:
    """Adds ``holdout``: a seeded, repeatable hash split independent of order and partitioning."""
    return df.withColumn("holdout", holdout_flag(key, seed, percent))


def encode_labels(flows: DataFrame, col: str = "label") -> DataFrame:
    """Distinct labels in code-point order with class indexes 0, 1, ... and their row counts.

    The distinct labels are the classes, a small set; the numbering window
    runs over that set only.
    """
    counts = flows.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col(col).isNotNull())
    idx = F.row_number().over(Window.orderBy(F.col(col))) - 1
    return counts.select(col, idx.cast("int").alias("label_index"), "rows")


def save_model(model: PipelineModel, path: str, estimator: Pipeline | None = None) -> None:
    """Save a fitted model (replacing what is there) and, optionally, its unfitted settings beside it."""
    model.write().overwrite().save(f"{path}/model")
    if estimator is not None:
        estimator.write().overwrite().save(f"{path}/settings")


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`; a clear error when there is none."""
    try:
        return PipelineModel.load(f"{path}/model")
    except Exception as exc:
        raise FileNotFoundError(f"no saved flow classifier under {path}") from exc


def load_settings(path: str) -> Pipeline:
    try:
        return Pipeline.load(f"{path}/settings")
    except Exception as exc:
        raise FileNotFoundError(f"no saved classifier settings under {path}") from exc


def train_holdout(features: DataFrame, feature_cols: Sequence[str] = FEATURES, **forest) -> tuple[PipelineModel, DataFrame, Pipeline]:
    """Fit on the training share of a seeded split; return the model, scored holdout and settings."""
    split = split_train_test(with_label_value(features))
    train = split.filter(~F.col("holdout"))
    if train.isEmpty():
        raise ValueError("no training rows: the feature table is empty")
    pipeline = forest_pipeline(feature_cols, **forest)
    model = pipeline.fit(train)
    holdout = split.filter(F.col("holdout"))
    preds = scored(model, holdout, ("flow_id", F.col("is_attack").cast("int").alias("is_attack")))
    return model, preds, pipeline


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Stored rows in an order and a number of partitions that follow from the data alone.

    The forest draws its samples by partition. With rows hashed and sorted by
    keys (``flow_id`` if none is given), into one partition for every
    ``ROWS_PER_PARTITION`` and ``LEAST_PARTITIONS`` more, the same rows and
    seed give the same forest on any machine.
    """
    keys = keys or ("flow_id",)
    stored = df.checkpoint()
    partitions = LEAST_PARTITIONS + stored.count() // ROWS_PER_PARTITION
    return stored.repartition(partitions, *keys).sortWithinPartitions(*keys).checkpoint()


def _flow_table(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """All-label features, materialised so training passes reuse them."""
    ensure_checkpoint_dir(spark)
    return spread(flow_features_all_labels(read_flow_records(spark, data_dir), days))


def run_split_train_test(spark: SparkSession, data_dir: str, seed: int = config.SPLIT_SEED,
                         percent: int = config.TEST_PERCENT) -> DataFrame:
    """Seeded holdout membership of every flow."""
    return split_train_test(read_flow_records(spark, data_dir).select("flow_id"), "flow_id", seed, percent)


def run_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with NULLs filled by training-set means, for training and holdout rows."""
    ensure_checkpoint_dir(spark)
    # Read for the means and for the result.
    feats = split_train_test(flow_features_all_labels(read_flow_records(spark, data_dir))).checkpoint()
    model = MeanImputer(inputCols=FEATURES).fit(feats.filter(~F.col("holdout")))
    return model.transform(feats).select("flow_id", *FEATURES)


def run_encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each distinct flow label, in sorted order."""
    return encode_labels(read_flow_records(spark, data_dir))


def run_train_holdout_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, **forest) -> DataFrame:
    """Train on five features with a seeded holdout and mean imputation; score the holdout.

    The holdout's accuracy, to two decimals, is written beside the model, in ``holdout_report``.
    """
    model, preds, pipeline = train_holdout(_flow_table(spark, data_dir), **forest)
    model_dir = model_dir or run_dir(spark, "flow_model")
    save_model(model, model_dir, pipeline)
    preds = preds.checkpoint()
    right = (F.col("prediction") == F.col("is_attack")).cast("double")
    preds.agg(F.count("*").alias("rows"), F.round(F.avg(right), 2).alias("accuracy")).write.mode("overwrite").json(
        f"{model_dir}/holdout_report")
    return preds


def run_train_full_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, **forest) -> DataFrame:
    """Four features, no split or imputation; predictions on the training rows themselves."""
    cols = FEATURES[:4]
    rows = with_label_value(_flow_table(spark, data_dir)).dropna(subset=cols)
    pipeline = forest_pipeline(cols, impute=False, **forest)
    model = pipeline.fit(rows)
    save_model(model, model_dir or run_dir(spark, "flow_model_four"), pipeline)
    return scored(model, rows, ("flow_id", F.col("is_attack").cast("int").alias("is_attack"))).drop("p_attack")


def run_train_attack_only_model(spark: SparkSession, data_dir: str, label: str = config.BRUTE_FORCE_LABEL,
                                **forest) -> DataFrame:
    """Train on brute-force flows only, as the original feature file allowed: one class."""
    ensure_checkpoint_dir(spark)
    feats = spread(flow_features(read_flow_records(spark, data_dir), label).withColumn(
        "target", F.lit(0.0)))
    split = split_train_test(feats)
    train, holdout = split.filter(~F.col("holdout")), split.filter(F.col("holdout"))
    classes = train.select("label").distinct().count()
    if classes < 2:
        log.warning("training saw a single class (%d); accuracy is 1.0 by construction", classes)
    model = forest_pipeline(FEATURES, label="target", **forest).fit(train)
    preds = model.transform(holdout)
    agg = preds.agg(F.count(F.lit(1)).alias("n_holdout"),
                    F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))
    n_train = train.count()
    return agg.select(F.lit(n_train).cast("long").alias("n_train"), "n_holdout", "accuracy",
                      F.lit(classes).cast("int").alias("classes"))


def predict_flows(model: PipelineModel, flows: DataFrame, missing: str = "impute",
                  keep: Sequence[str] = ("flow_id",)) -> DataFrame:
    """Build features over the scored flows themselves and predict brute force per flow.

    ``keep`` names the columns that identify a flow in the result.
    """
    feats = flow_features(flows)
    if missing == "drop":
        feats = drop_any_nonfinite(feats, FEATURES)
    elif missing != "impute":
        raise ValueError("missing must be 'impute' or 'drop'")
    return scored(model, feats, keep)


def run_predict_flows(spark: SparkSession, data_dir: str, model_dir: str | None = None, missing: str = "impute",
                      output: str | None = None) -> DataFrame:
    """Score every flow with the saved holdout-trained classifier and write the predictions."""
    if model_dir is None:
        model_dir = run_dir(spark, "flow_model")
        run_train_holdout_model(spark, data_dir, model_dir)
    model = load_model(model_dir)
    preds = predict_flows(model, read_flow_records(spark, data_dir), missing)
    out = output or run_dir(spark, "flow_predictions")
    preds.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save, load back and score the holdout with both models."""
    table = _flow_table(spark, data_dir)
    model, preds, pipeline = train_holdout(table)
    path = model_dir or run_dir(spark, "flow_model")
    save_model(model, path, pipeline)
    again = load_model(path)
    holdout = split_train_test(with_label_value(table)).filter(F.col("holdout"))
    before = scored(model, holdout).withColumnsRenamed({"prediction": "pred_before", "p_attack": "p_before"})
    after = scored(again, holdout).withColumnsRenamed({"prediction": "pred_after", "p_attack": "p_after"})
    return before.join(after, "flow_id").select("flow_id", "p_before", "p_after", "pred_before", "pred_after")


def run_refit_model(spark: SparkSession, data_dir: str, days: Sequence[str] = ("thu",),
                    settings_dir: str | None = None) -> DataFrame:
    """Refit saved classifier settings on the flows of some capture days and score them."""
    if settings_dir is None:
        settings_dir = run_dir(spark, "flow_model")
        forest_pipeline().write().overwrite().save(f"{settings_dir}/settings")
    pipeline = load_settings(settings_dir)
    rows = with_label_value(_flow_table(spark, data_dir, list(days)))
    model = pipeline.fit(rows)
    return scored(model, rows, ("flow_id", F.col("is_attack").cast("int").alias("is_attack")))


def cross_dataset_eval(train: DataFrame, test: DataFrame, clean: bool = False,
                       model_dir: str | None = None, curves_dir: str | None = None,
                       **forest) -> DataFrame:
    """Fit on one capture's features, score another's, and report PR and ROC areas.

    Both sets are the stored result of :func:`flow_features_all_labels`, each
    built over its own flows; test rows are imputed with the training means.
    With ``clean``, rows where no feature is finite are dropped from both
    sets first.
    """
    from trafficlens.operators.filters import drop_all_nonfinite
    from trafficlens.plans.evaluation import pr_area, pr_points, roc_area, roc_points, score_counts

    train, test = with_label_value(train), with_label_value(test)
    if clean:
        train, test = drop_all_nonfinite(train, FEATURES), drop_all_nonfinite(test, FEATURES)
    pipeline = forest_pipeline(**forest)
    model = pipeline.fit(train)
    if model_dir:
        save_model(model, model_dir, pipeline)
    preds = scored(model, test, ("flow_id", F.col("is_attack").cast("int").alias("is_attack")))
    counts = score_counts(preds, "is_attack", "p_attack").checkpoint()
    if curves_dir:
        pr_points(counts).write.mode("overwrite").parquet(f"{curves_dir}/pr_curve")
        roc_points(counts).write.mode("overwrite").parquet(f"{curves_dir}/roc_curve")
    pr = pr_area(counts).select("pr_auc", F.lit(1).alias("_one"))
    roc = roc_area(counts).select("roc_auc", F.lit(1).alias("_one"))
    n_train, n_test = train.count(), test.count()
    return pr.join(roc, "_one").select(F.lit("clean" if clean else "raw").alias("variant"),
                                       F.lit(n_train).cast("long").alias("n_train"),
                                       F.lit(n_test).cast("long").alias("n_test"), "pr_auc", "roc_auc")


def run_cross_dataset_eval(spark: SparkSession, data_dir: str, train_days: Sequence[str] = ("thu",),
                           test_days: Sequence[str] = ("fri",), **forest) -> DataFrame:
    """Train on some capture days, test on others; areas before and after dropping non-finite rows."""
    train, test = (_flow_table(spark, data_dir, days) for days in (train_days, test_days))
    base = run_dir(spark, "cross_dataset_eval")
    rows = [cross_dataset_eval(train, test, clean, f"{base}/{v}/model", f"{base}/{v}/curves", **forest)
            for v, clean in (("raw", False), ("clean", True))]
    out = f"{base}/summary"
    rows[0].unionByName(rows[1]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) of the split, the imputation and the label encoding at their defaults.
SPLIT_SQL = """
SELECT flow_id, ('0x' || substr(md5('42:' || flow_id), 1, 8))::UBIGINT % 100 < 20 AS holdout FROM flow_records
"""

ENCODE_LABELS_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INT) AS label_index, count(*) AS rows
FROM flow_records WHERE label IS NOT NULL GROUP BY label
"""


def impute_sql(features_sql: str) -> str:
    fill = ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in FEATURES)
    means = ", ".join(f"coalesce(avg({c}) FILTER (WHERE NOT holdout), 0) AS m_{c}" for c in FEATURES)
    return f"""
WITH f AS ({features_sql}),
s AS (SELECT f.*, ('0x' || substr(md5('42:' || flow_id), 1, 8))::UBIGINT % 100 < 20 AS holdout FROM f),
m AS (SELECT {means} FROM s)
SELECT flow_id, {fill} FROM s, m
"""
