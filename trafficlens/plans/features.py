"""Per-flow group-count features of the flow classifier.

For every flow, over the flows kept by an optional label or day filter
(applied first, because it changes the group counts):

* ``equal_sized``   = backward packets, floor-divided by ``t``;
* ``similar_sized`` = flows with the same forward byte total and a known
  backward packet count, floor-divided by ``t``;
* ``tcp_conns``     = flows to the same destination port, floor-divided by ``t``;
* ``tcp_pkts``      = forward packets of the flows to that port, floor-divided by ``t``;
* ``short_conns``   = on short flows (duration below ``limit``), the short flows to
  that port, not divided; NULL on flows that are not short.

``t`` (default 10) is called an interval but is only a divisor. A NULL
grouping key gives a NULL feature and the row stays.

Group features are built as aggregates joined back to their rows rather
than as window functions: a window partitioned by port would send every
flow of a popular port (80 and 443 carry over half of all flows) to one
task. The port aggregate is bounded by the 65,536 possible ports and is
broadcast; the byte-total aggregate is joined by key, with adaptive
execution splitting a skewed byte total (such as 0) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import floor_div
from trafficlens.operators.filters import FEATURES, filter_label
from trafficlens.sources.tables import read_flow_records

# The feature columns' names in the feature CSV, in order.
FEATURE_HEADERS = {
    "equal_sized": "Number of equally sized response packets",
    "similar_sized": "Number of similarly sized responses",
    "tcp_conns": "Number of TCP connections",
    "tcp_pkts": "Number of TCP packets",
    "short_conns": "Number of short-living TCP connections",
}


def _port_stats(flows: DataFrame, limit: int) -> DataFrame:
    # At most one row per possible port (65,536 plus NULL): safe to broadcast.
    stats = (flows.groupBy("dst_port")
             .agg(F.count(F.lit(1)).alias("_port_flows"),
                  F.coalesce(F.sum("fwd_pkts"), F.lit(0)).alias("_port_fwd_pkts"),
                  F.count_if(F.col("flow_duration") < F.lit(limit)).alias("_port_short")))
    return F.broadcast(stats.filter(F.col("dst_port").isNotNull()))


def _byte_stats(flows: DataFrame) -> DataFrame:
    return (flows.filter(F.col("fwd_bytes").isNotNull()).groupBy("fwd_bytes")
            .agg(F.count("bwd_pkts").alias("_same_bytes")))


def feat_equal_sized(flows: DataFrame, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    return flows.withColumn("equal_sized", floor_div("bwd_pkts", t))


def feat_similar_sized(flows: DataFrame, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    joined = flows.join(_byte_stats(flows), "fwd_bytes", "left")
    return joined.withColumn("similar_sized", floor_div("_same_bytes", t)).drop("_same_bytes")


def _with_port_features(flows: DataFrame, t: int, limit: int, which: Sequence[str]) -> DataFrame:
    joined = flows.join(_port_stats(flows, limit), "dst_port", "left")
    if "tcp_conns" in which:
        joined = joined.withColumn("tcp_conns", floor_div("_port_flows", t))
    if "tcp_pkts" in which:
        joined = joined.withColumn("tcp_pkts", floor_div("_port_fwd_pkts", t))
    if "short_conns" in which:
        short = F.col("flow_duration") < F.lit(limit)
        joined = joined.withColumn("short_conns", F.when(short, F.col("_port_short")))
    return joined.drop("_port_flows", "_port_fwd_pkts", "_port_short")


def feat_tcp_conns(flows: DataFrame, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    return _with_port_features(flows, t, config.SHORT_FLOW_LIMIT, ["tcp_conns"])


def feat_tcp_pkts(flows: DataFrame, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    return _with_port_features(flows, t, config.SHORT_FLOW_LIMIT, ["tcp_pkts"])


def feat_short_conns(flows: DataFrame, limit: int = config.SHORT_FLOW_LIMIT) -> DataFrame:
    return _with_port_features(flows, config.FEATURE_DIVISOR, limit, ["short_conns"])


def flow_features(flows: DataFrame, label: str | None = None, t: int = config.FEATURE_DIVISOR,
                  limit: int = config.SHORT_FLOW_LIMIT, days: Sequence[str] | None = None) -> DataFrame:
    """All five features on every kept flow; the label and day filters come first."""
    if label is not None:
        flows = filter_label(flows, label)
    if days is not None:
        flows = flows.filter(F.col("capture_day").isin(list(days)))
    out = feat_similar_sized(flows, t)
    out = _with_port_features(out, t, limit, ["tcp_conns", "tcp_pkts", "short_conns"])
    return feat_equal_sized(out, t)


def with_attack_flag(df: DataFrame, label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """``is_attack``: 1 when the label equals the brute-force label exactly, else 0."""
    return df.withColumn("is_attack", F.coalesce((F.col("label") == F.lit(label)).cast("int"), F.lit(0)))


def flow_features_all_labels(flows: DataFrame, days: Sequence[str] | None = None,
                             t: int = config.FEATURE_DIVISOR, limit: int = config.SHORT_FLOW_LIMIT) -> DataFrame:
    """Features over flows of every label, kept beside the label and the attack flag."""
    feats = with_attack_flag(flow_features(flows, None, t, limit, days))
    return feats.select("flow_id", *FEATURES, "capture_day", "label", "is_attack")


def feature_profile(features: DataFrame) -> DataFrame:
    """Distinct feature rows (NULL equal to NULL) and how many flows have each."""
    return features.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("rows"))


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature CSV: the five long headers in order, NULL as an empty field, no index."""
    out = features.select(*[F.col(c).alias(FEATURE_HEADERS[c]) for c in FEATURES])
    out.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV written by :func:`write_features` back under the short names."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(*[F.expr(f"try_cast(try_cast(`{FEATURE_HEADERS[c]}` AS DOUBLE) AS BIGINT)").alias(c)
                        for c in FEATURES])


# Jobs over the flow_records table.

def run_feat_equal_sized(spark: SparkSession, data_dir: str, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    """Per flow, backward packets floor-divided by ``t``."""
    return feat_equal_sized(read_flow_records(spark, data_dir), t).select("flow_id", "equal_sized")


def run_feat_similar_sized(spark: SparkSession, data_dir: str, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    """Per flow, the flows sharing its forward byte total, floor-divided by ``t``."""
    return feat_similar_sized(read_flow_records(spark, data_dir), t).select("flow_id", "similar_sized")


def run_feat_tcp_conns(spark: SparkSession, data_dir: str, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    """Per flow, the flows to its destination port, floor-divided by ``t``."""
    return feat_tcp_conns(read_flow_records(spark, data_dir), t).select("flow_id", "tcp_conns")


def run_feat_tcp_pkts(spark: SparkSession, data_dir: str, t: int = config.FEATURE_DIVISOR) -> DataFrame:
    """Per flow, the forward packets of all flows to its port, floor-divided by ``t``."""
    return feat_tcp_pkts(read_flow_records(spark, data_dir), t).select("flow_id", "tcp_pkts")


def run_feat_short_conns(spark: SparkSession, data_dir: str, limit: int = config.SHORT_FLOW_LIMIT) -> DataFrame:
    """Per short flow, the short flows to its port; NULL on other flows."""
    return feat_short_conns(read_flow_records(spark, data_dir), limit).select("flow_id", "short_conns")


def run_flow_feature_extraction(spark: SparkSession, data_dir: str, label: str = config.BRUTE_FORCE_LABEL,
                                output: str | None = None) -> DataFrame:
    """Keep brute-force flows, derive the five features and write the feature CSV."""
    from trafficlens.session import run_dir

    feats = flow_features(read_flow_records(spark, data_dir), label).select("flow_id", *FEATURES)
    out = run_dir(spark, "flow_features") if output is None else output
    feats = feats.checkpoint()
    write_features(feats, out)
    return feats


def run_flow_features_all_labels(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None,
                                 output: str | None = None) -> DataFrame:
    """Features over flows of every label, persisted as a table for training and scoring."""
    from trafficlens.session import run_dir

    feats = flow_features_all_labels(read_flow_records(spark, data_dir), days)
    out = run_dir(spark, "flow_feature_table") if output is None else output
    feats.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_feature_profile(spark: SparkSession, data_dir: str, label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Distribution of distinct feature rows of the brute-force feature set."""
    return feature_profile(flow_features(read_flow_records(spark, data_dir), label))


_FEATURE_SQL = """
WITH k AS (SELECT * FROM flow_records {where}),
b AS (SELECT fwd_bytes, count(bwd_pkts) AS c FROM k WHERE fwd_bytes IS NOT NULL GROUP BY fwd_bytes),
p AS (SELECT dst_port, count(*) AS c, coalesce(sum(fwd_pkts), 0) AS s,
             count(*) FILTER (WHERE flow_duration < 200) AS sh
      FROM k WHERE dst_port IS NOT NULL GROUP BY dst_port)
SELECT k.flow_id,
       CAST(floor(k.bwd_pkts / 10) AS BIGINT) AS equal_sized,
       CAST(floor(b.c / 10) AS BIGINT) AS similar_sized,
       CAST(floor(p.c / 10) AS BIGINT) AS tcp_conns,
       CAST(floor(p.s / 10) AS BIGINT) AS tcp_pkts,
       CASE WHEN k.flow_duration < 200 THEN p.sh END AS short_conns{extra}
FROM k LEFT JOIN b ON k.fwd_bytes = b.fwd_bytes LEFT JOIN p ON k.dst_port = p.dst_port
"""

# Reference SQL (DuckDB) of the feature jobs at their defaults.
ATTACK_FEATURES_SQL = _FEATURE_SQL.format(where="WHERE label = 'Web Attack � Brute Force'", extra="")
ALL_LABEL_FEATURES_SQL = _FEATURE_SQL.format(
    where="", extra=", k.capture_day, k.label, CAST(k.label = 'Web Attack � Brute Force' AS INT) AS is_attack")
FEATURE_PROFILE_SQL = f"""
SELECT equal_sized, similar_sized, tcp_conns, tcp_pkts, short_conns, count(*) AS rows
FROM ({ATTACK_FEATURES_SQL}) GROUP BY ALL
"""


def single_feature_sql(name: str) -> str:
    all_rows = _FEATURE_SQL.format(where="", extra="")
    return f"SELECT flow_id, {name} FROM ({all_rows})"
