"""Row filters applied before any aggregation, so Catalyst pushes them into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import finite

FEATURES = ["equal_sized", "similar_sized", "tcp_conns", "tcp_pkts", "short_conns"]


def service_traffic(port: int = config.SERVICE_PORT, proto: str = config.SERVICE_PROTO):
    """Predicate: the responder port is the service port and the transport matches exactly.

    UDP on the service port and connections whose client port happens to be
    the service port do not match; NULLs never match.
    """
    return (F.col("resp_p") == F.lit(port)) & (F.col("proto") == F.lit(proto))


def filter_service(df: DataFrame, port: int = config.SERVICE_PORT, proto: str = config.SERVICE_PROTO) -> DataFrame:
    """Rows of the watched service, unchanged (repeated rows included)."""
    return df.filter(service_traffic(port, proto))


def filter_responses(packets: DataFrame) -> DataFrame:
    """Packets sent by the responder; ``orig_h``/``resp_h`` name the connection, not the sender."""
    return packets.filter(F.col("is_orig") == F.lit(False))


def filter_payload_sizes(packets: DataFrame, full_len: int = config.FULL_PACKET_LEN) -> DataFrame:
    """Drop empty packets and full-length segments; longer packets stay."""
    return packets.filter(~F.col("payload_len").isin(0, full_len))


def size_candidates(packets: DataFrame, port: int = config.SERVICE_PORT, proto: str = config.SERVICE_PROTO,
                    full_len: int = config.FULL_PACKET_LEN) -> DataFrame:
    """Service responses whose size is informative: the input of both size detectors."""
    return filter_payload_sizes(filter_responses(filter_service(packets, port, proto)), full_len)


def is_short(max_us: int = config.SHORT_CONN_MAX_US):
    """Predicate: the connection lasted at most ``max_us`` microseconds; NULL is not short."""
    return F.coalesce(F.col("duration_us") <= F.lit(max_us), F.lit(False))


def filter_short_conns(conns: DataFrame, max_us: int = config.SHORT_CONN_MAX_US) -> DataFrame:
    """Connections that lasted at most ``max_us`` (inclusive); NULL durations are dropped."""
    return conns.filter(F.col("duration_us") <= F.lit(max_us))


def unique_connections(conns: DataFrame) -> DataFrame:
    """One row per ``uid``: repeated deliveries of a connection are identical copies.

    The dedup is a hash aggregate on ``uid`` with map-side combining, so a
    connection delivered many times costs one shuffled row per map task.
    """
    return conns.dropDuplicates(["uid"])


def filter_label(flows: DataFrame, label: str = config.BRUTE_FORCE_LABEL) -> DataFrame:
    """Flows whose label equals ``label`` exactly (case, spaces and every character count)."""
    return flows.filter(F.col("label") == F.lit(label))


def filter_short_flows(flows: DataFrame, limit: int = config.SHORT_FLOW_LIMIT) -> DataFrame:
    """Flows strictly shorter than ``limit`` in the meter's own duration unit."""
    return flows.filter(F.col("flow_duration") < F.lit(limit))


def select_features(features: DataFrame, feature_set: str = "five", key: str = "flow_id") -> DataFrame:
    """The key and the model's features: all five, or ``'four'`` without ``short_conns``."""
    if feature_set not in ("five", "four"):
        raise ValueError("feature_set must be 'five' or 'four'")
    cols = FEATURES if feature_set == "five" else FEATURES[:4]
    return features.select(key, *cols)


def drop_any_nonfinite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose every chosen column is finite (not NULL, NaN or infinite)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(c)
    return df.filter(cond)


def drop_all_nonfinite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where at least one chosen column is finite; rows with none are dropped."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | finite(c)
    return df.filter(cond)
