"""The five brute-force detectors, each keyed by server (destination) or client (origin).

* connection count: connections per host and epoch;
* packet count: packets per host and epoch, both directions, empty ones too;
* short connections: connections lasting at most one second;
* equal-sized responses: the most frequent response sizes per host and epoch;
* similar-sized responses: the fullest band of response sizes within 100 bytes.

Every comparison is ``n >= threshold`` over clock-aligned UTC epochs
``[window_start, window_end)``; connections count in the epoch of their
``end_ts`` (when the monitor removes their state) and packets in that of
their ``ts``. A connection counts once however often its row is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.operators.epochs import ORIENTATIONS, epoch_counts, host_column
from trafficlens.operators.filters import filter_service, is_short, size_candidates, unique_connections
from trafficlens.operators.sizes import best_band, size_bands, size_histogram, top_sizes
from trafficlens.plans.notices import to_notices, write_notice_log
from trafficlens.session import run_dir
from trafficlens.sources.tables import read_conn_log, read_packet_log

COUNT_COLUMNS = ["window_start", "window_end", "host", "n"]
EQUAL_COLUMNS = ["window_start", "window_end", "host", "size", "n", "epsilon"]
SIMILAR_COLUMNS = ["window_start", "window_end", "host", "size", "n", "n_sizes"]


def _key(orientation: str) -> str:
    if orientation not in ORIENTATIONS:
        raise ValueError(f"orientation must be one of {sorted(ORIENTATIONS)}")
    return host_column(orientation)


def conn_count(conns: DataFrame, orientation: str = "destination", *, port: int = config.SERVICE_PORT,
               proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
               threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Hosts with at least ``threshold`` service connections in an epoch."""
    key = _key(orientation)
    service = unique_connections(filter_service(conns, port, proto).select("uid", "end_ts", key))
    counts = epoch_counts(service, key, "end_ts", epoch, offset)
    return counts.filter(F.col("n") >= F.lit(threshold)).select(*COUNT_COLUMNS)


def short_conn(conns: DataFrame, orientation: str = "destination", *, port: int = config.SERVICE_PORT,
               proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
               threshold: int = config.COUNT_THRESHOLD, max_us: int = config.SHORT_CONN_MAX_US) -> DataFrame:
    """Hosts with at least ``threshold`` service connections of at most ``max_us`` in an epoch."""
    key = _key(orientation)
    service = filter_service(conns, port, proto).filter(is_short(max_us)).select("uid", "end_ts", key)
    counts = epoch_counts(unique_connections(service), key, "end_ts", epoch, offset)
    return counts.filter(F.col("n") >= F.lit(threshold)).select(*COUNT_COLUMNS)


def packet_count(packets: DataFrame, orientation: str = "destination", *, port: int = config.SERVICE_PORT,
                 proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
                 threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Hosts with at least ``threshold`` service packets in an epoch (every row counts)."""
    key = _key(orientation)
    counts = epoch_counts(filter_service(packets, port, proto), key, "ts", epoch, offset)
    return counts.filter(F.col("n") >= F.lit(threshold)).select(*COUNT_COLUMNS)


def equal_sized(packets: DataFrame, orientation: str = "destination", *, port: int = config.SERVICE_PORT,
                proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
                threshold: int = config.SIZE_THRESHOLD, k: int = config.TOP_SIZES,
                full_len: int = config.FULL_PACKET_LEN) -> DataFrame:
    """One alert per host, epoch and size among its ``k`` most frequent response sizes with ``n >= threshold``."""
    hist = size_histogram(size_candidates(packets, port, proto, full_len), _key(orientation), epoch, offset)
    return equal_sized_from_histogram(hist, threshold, k)


def equal_sized_from_histogram(hist: DataFrame, threshold: int = config.SIZE_THRESHOLD,
                               k: int = config.TOP_SIZES) -> DataFrame:
    return top_sizes(hist, k, min_count=threshold).select(*EQUAL_COLUMNS)


def similar_sized(packets: DataFrame, orientation: str = "destination", *, port: int = config.SERVICE_PORT,
                  proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
                  threshold: int = config.SIZE_THRESHOLD, deviation: int = config.SIZE_DEVIATION,
                  full_len: int = config.FULL_PACKET_LEN) -> DataFrame:
    """At most one alert per host and epoch: its fullest size band with ``n >= threshold``."""
    hist = size_histogram(size_candidates(packets, port, proto, full_len), _key(orientation), epoch, offset)
    return similar_sized_from_histogram(hist, threshold, deviation)


def similar_sized_from_histogram(hist: DataFrame, threshold: int = config.SIZE_THRESHOLD,
                                 deviation: int = config.SIZE_DEVIATION) -> DataFrame:
    return best_band(size_bands(hist, deviation), threshold).select(*SIMILAR_COLUMNS)


def run_equal_sized_approx(spark: SparkSession, data_dir: str, orientation: str = "destination",
                           **params) -> DataFrame:
    """Equal-size alerts with the error bound of each count.

    What is kept of a host's epoch is one number for each payload size, of which
    there are at most about 65 thousand whatever the traffic. So counts need
    no sketch to fit in memory: they are exact, and the bound is 0.
    """
    return equal_sized(read_packet_log(spark, data_dir), orientation, **params)


DETECTORS = {
    "conn_count_dest": (conn_count, "conn_log", "destination"),
    "conn_count_orig": (conn_count, "conn_log", "origin"),
    "packet_count_dest": (packet_count, "packet_log", "destination"),
    "packet_count_orig": (packet_count, "packet_log", "origin"),
    "short_conn_dest": (short_conn, "conn_log", "destination"),
    "short_conn_orig": (short_conn, "conn_log", "origin"),
    "equal_sized_dest": (equal_sized, "packet_log", "destination"),
    "equal_sized_orig": (equal_sized, "packet_log", "origin"),
    "similar_sized_dest": (similar_sized, "packet_log", "destination"),
    "similar_sized_orig": (similar_sized, "packet_log", "origin"),
}


def run_detector(spark: SparkSession, data_dir: str, name: str, notice_dir: str | None = None, **params) -> DataFrame:
    """Run one detector over a stored table, store its alerts and append each to the notice log."""
    fn, table, orientation = DETECTORS[name]
    reader = read_conn_log if table == "conn_log" else read_packet_log
    alerts = fn(reader(spark, data_dir), orientation, **params)
    base = run_dir(spark, name)
    alerts.write.parquet(f"{base}/alerts")
    stored = spark.read.schema(alerts.schema).parquet(f"{base}/alerts")
    write_notice_log(to_notices(stored.withColumn("detector", F.lit(name))), notice_dir or f"{base}/notices")
    return stored


def run_conn_count_dest(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Servers with at least 10 HTTPS connections in a 10-minute epoch."""
    return run_detector(spark, data_dir, "conn_count_dest", **params)


def run_conn_count_orig(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clients with at least 10 HTTPS connections in a 10-minute epoch."""
    return run_detector(spark, data_dir, "conn_count_orig", **params)


def run_packet_count_dest(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Servers with at least 10 HTTPS packets in a 10-minute epoch."""
    return run_detector(spark, data_dir, "packet_count_dest", **params)


def run_packet_count_orig(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clients with at least 10 HTTPS packets in a 10-minute epoch."""
    return run_detector(spark, data_dir, "packet_count_orig", **params)


def run_short_conn_dest(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Servers with at least 10 HTTPS connections of at most 1 s in a 10-minute epoch."""
    return run_detector(spark, data_dir, "short_conn_dest", **params)


def run_short_conn_orig(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clients with at least 10 HTTPS connections of at most 1 s in a 10-minute epoch."""
    return run_detector(spark, data_dir, "short_conn_orig", **params)


def run_equal_sized_dest(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Servers sending at least 750 HTTPS responses of one size in an epoch, per size."""
    return run_detector(spark, data_dir, "equal_sized_dest", **params)


def run_equal_sized_orig(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clients receiving at least 750 HTTPS responses of one size in an epoch, per size."""
    return run_detector(spark, data_dir, "equal_sized_orig", **params)


def run_similar_sized_dest(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Servers sending at least 750 HTTPS responses within 100 bytes of one size in an epoch."""
    return run_detector(spark, data_dir, "similar_sized_dest", **params)


def run_similar_sized_orig(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clients receiving at least 750 HTTPS responses within 100 bytes of one size in an epoch."""
    return run_detector(spark, data_dir, "similar_sized_orig", **params)


# Reference SQL (DuckDB, over views named after the tables) stating what the
# detectors return at their defaults. ``{host}`` is resp_h or orig_h.
EPOCH_START_SQL = "make_timestamp(epoch_us({t}) - epoch_us({t}) % 600000000)"

CONN_COUNT_SQL = """
WITH c AS (
  SELECT uid, any_value(end_ts) AS end_ts, any_value({host}) AS host
  FROM conn_log WHERE resp_p = 443 AND proto = 'tcp' GROUP BY uid),
e AS (SELECT make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % 600000000) AS window_start, host
      FROM c WHERE host IS NOT NULL AND end_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS n
FROM e GROUP BY window_start, host HAVING count(*) >= 10
"""

SHORT_CONN_SQL = """
WITH c AS (
  SELECT uid, any_value(end_ts) AS end_ts, any_value({host}) AS host
  FROM conn_log WHERE resp_p = 443 AND proto = 'tcp' AND duration_us <= 1000000 GROUP BY uid),
e AS (SELECT make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % 600000000) AS window_start, host
      FROM c WHERE host IS NOT NULL AND end_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS n
FROM e GROUP BY window_start, host HAVING count(*) >= 10
"""

PACKET_COUNT_SQL = """
WITH e AS (SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS window_start, {host} AS host
           FROM packet_log WHERE resp_p = 443 AND proto = 'tcp' AND {host} IS NOT NULL AND ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS n
FROM e GROUP BY window_start, host HAVING count(*) >= 10
"""

SIZE_HISTOGRAM_SQL = """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS window_start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) + INTERVAL 10 MINUTE AS window_end,
       {host} AS host, payload_len AS size, count(*) AS n
FROM packet_log
WHERE resp_p = 443 AND proto = 'tcp' AND NOT is_orig AND payload_len NOT IN (0, 16406)
  AND {host} IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

EQUAL_SIZED_SQL = """
WITH h AS ({histogram}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, host ORDER BY n DESC, size) AS rk FROM h)
SELECT window_start, window_end, host, size, n, CAST(0 AS BIGINT) AS epsilon
FROM r WHERE rk <= 10 AND n >= 750
"""

SIMILAR_SIZED_SQL = """
WITH h AS ({histogram}),
b AS (SELECT a.window_start, a.window_end, a.host, a.size, sum(o.n) AS n, count(*) AS n_sizes
      FROM h a JOIN h o ON a.window_start = o.window_start AND a.host = o.host
                       AND o.size BETWEEN a.size - 100 AND a.size + 100
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, host ORDER BY n DESC, size) AS rk
      FROM b WHERE n >= 750)
SELECT window_start, window_end, host, size, CAST(n AS BIGINT) AS n, n_sizes FROM r WHERE rk = 1
"""


def detector_sql(name: str) -> str:
    """Reference SQL of one detector at its defaults."""
    host = "resp_h" if name.endswith("_dest") else "orig_h"
    hist = SIZE_HISTOGRAM_SQL.format(host=host)
    if name.startswith("conn_count"):
        return CONN_COUNT_SQL.format(host=host)
    if name.startswith("short_conn"):
        return SHORT_CONN_SQL.format(host=host)
    if name.startswith("packet_count"):
        return PACKET_COUNT_SQL.format(host=host)
    if name.startswith("equal_sized"):
        return EQUAL_SIZED_SQL.format(histogram=hist)
    return SIMILAR_SIZED_SQL.format(histogram=hist)
