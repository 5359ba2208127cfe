"""Jobs applying the flow filters: label, short duration, feature selection and finiteness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trafficlens import config
from trafficlens.operators import filters as flt
from trafficlens.plans.features import flow_features_all_labels
from trafficlens.sources.tables import read_flow_records

FLOW_COLUMNS = ["flow_id", "dst_port", "fwd_pkts", "bwd_pkts", "fwd_bytes", "flow_duration", "label"]
RATES = ["flow_bytes_per_s", "flow_pkts_per_s"]


def run_filter_label(spark: SparkSession, data_dir: str, label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Flows whose label equals ``label`` exactly."""
    return flt.filter_label(read_flow_records(spark, data_dir), label).select(*FLOW_COLUMNS)


def run_filter_short_flows(spark: SparkSession, data_dir: str, limit: int = config.SHORT_FLOW_LIMIT) -> DataFrame:
    """Flows shorter than ``limit`` in the meter's duration unit."""
    return flt.filter_short_flows(read_flow_records(spark, data_dir), limit).select(*FLOW_COLUMNS)


def run_select_features(spark: SparkSession, data_dir: str, feature_set: str = "five") -> DataFrame:
    """The model's feature columns of every flow: all five, or four without short connections."""
    return flt.select_features(flow_features_all_labels(read_flow_records(spark, data_dir)), feature_set)


def run_drop_any_nonfinite(spark: SparkSession, data_dir: str, cols: Sequence[str] = RATES) -> DataFrame:
    """Flows whose chosen rate columns are all finite."""
    return flt.drop_any_nonfinite(read_flow_records(spark, data_dir), cols).select("flow_id", *RATES)


def run_drop_all_nonfinite(spark: SparkSession, data_dir: str, cols: Sequence[str] = RATES) -> DataFrame:
    """Flows where at least one chosen rate column is finite."""
    return flt.drop_all_nonfinite(read_flow_records(spark, data_dir), cols).select("flow_id", *RATES)


# Reference SQL (DuckDB) at the defaults.
FILTER_LABEL_SQL = f"SELECT {', '.join(FLOW_COLUMNS)} FROM flow_records WHERE label = 'Web Attack � Brute Force'"
FILTER_SHORT_FLOWS_SQL = f"SELECT {', '.join(FLOW_COLUMNS)} FROM flow_records WHERE flow_duration < 200"
DROP_ANY_NONFINITE_SQL = """
SELECT flow_id, flow_bytes_per_s, flow_pkts_per_s FROM flow_records
WHERE coalesce(isfinite(flow_bytes_per_s), false) AND coalesce(isfinite(flow_pkts_per_s), false)
"""
DROP_ALL_NONFINITE_SQL = """
SELECT flow_id, flow_bytes_per_s, flow_pkts_per_s FROM flow_records
WHERE coalesce(isfinite(flow_bytes_per_s), false) OR coalesce(isfinite(flow_pkts_per_s), false)
"""


def select_features_sql(all_label_features_sql: str) -> str:
    return (f"SELECT flow_id, equal_sized, similar_sized, tcp_conns, tcp_pkts, short_conns "
            f"FROM ({all_label_features_sql})")
