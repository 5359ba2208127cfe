"""The detectors' intermediate stages as jobs of their own: service, direction,
size and duration filters, per-epoch counts, size histograms, top sizes,
size bands and best bands. Useful for inspecting why a detector did or did
not fire, and for tuning thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.operators import filters as flt
from trafficlens.operators.epochs import epoch_counts as _epoch_counts
from trafficlens.operators.sizes import best_band, size_bands, size_histogram, top_sizes
from trafficlens.sources.tables import PACKET_LOG, read_conn_log, read_packet_log

PACKET_COLUMNS = [f.name for f in PACKET_LOG.fields]


def run_filter_service(spark: SparkSession, data_dir: str, port: int = config.SERVICE_PORT,
                       proto: str = config.SERVICE_PROTO) -> DataFrame:
    """Packets of the watched service (responder port and transport match)."""
    return flt.filter_service(read_packet_log(spark, data_dir), port, proto)


def run_filter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets sent by the responder of their connection."""
    return flt.filter_responses(read_packet_log(spark, data_dir))


def run_filter_payload_sizes(spark: SparkSession, data_dir: str, full_len: int = config.FULL_PACKET_LEN) -> DataFrame:
    """Packets that are neither empty nor exactly a full segment."""
    return flt.filter_payload_sizes(read_packet_log(spark, data_dir), full_len)


def run_filter_short_conns(spark: SparkSession, data_dir: str, max_us: int = config.SHORT_CONN_MAX_US) -> DataFrame:
    """Distinct connections that lasted at most ``max_us``."""
    conns = read_conn_log(spark, data_dir).select("uid", "end_ts", "orig_h", "resp_h", "resp_p", "proto",
                                                  "duration_us")
    return flt.unique_connections(flt.filter_short_conns(conns, max_us))


def run_epoch_counts(spark: SparkSession, data_dir: str, key: str = "resp_h", epoch: str = config.EPOCH,
                     offset: str = config.EPOCH_OFFSET, port: int = config.SERVICE_PORT) -> DataFrame:
    """Service connections per host and epoch, before any threshold."""
    conns = flt.filter_service(read_conn_log(spark, data_dir), port).select("uid", "end_ts", key)
    return _epoch_counts(flt.unique_connections(conns), key, "end_ts", epoch, offset)


def _histogram(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return size_histogram(flt.size_candidates(read_packet_log(spark, data_dir)), key)


def run_size_histogram(spark: SparkSession, data_dir: str, key: str = "resp_h") -> DataFrame:
    """Service responses per host, epoch and payload size."""
    return _histogram(spark, data_dir, key)


def run_top_sizes(spark: SparkSession, data_dir: str, key: str = "resp_h", k: int = config.TOP_SIZES) -> DataFrame:
    """The ``k`` most frequent response sizes per host and epoch."""
    ranked = top_sizes(_histogram(spark, data_dir, key), k)
    return ranked.select("window_start", "window_end", "host", F.col("rank").cast("int"), "size", "n", "epsilon")


def run_size_bands(spark: SparkSession, data_dir: str, key: str = "resp_h",
                   deviation: int = config.SIZE_DEVIATION) -> DataFrame:
    """Per observed size, the packets and distinct sizes within ``deviation`` bytes."""
    return size_bands(_histogram(spark, data_dir, key), deviation)


def run_best_band(spark: SparkSession, data_dir: str, key: str = "resp_h", deviation: int = config.SIZE_DEVIATION,
                  threshold: int = config.SIZE_THRESHOLD) -> DataFrame:
    """The fullest qualifying size band per host and epoch."""
    return best_band(size_bands(_histogram(spark, data_dir, key), deviation), threshold)


# Reference SQL (DuckDB) of the stages at their defaults.
FILTER_SERVICE_SQL = "SELECT * FROM packet_log WHERE resp_p = 443 AND proto = 'tcp'"
FILTER_RESPONSES_SQL = "SELECT * FROM packet_log WHERE is_orig = false"
FILTER_PAYLOAD_SIZES_SQL = "SELECT * FROM packet_log WHERE payload_len NOT IN (0, 16406)"
FILTER_SHORT_CONNS_SQL = """
SELECT DISTINCT uid, end_ts, orig_h, resp_h, resp_p, proto, duration_us
FROM conn_log WHERE duration_us <= 1000000
"""
EPOCH_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT uid, end_ts, resp_h AS host FROM conn_log WHERE resp_p = 443 AND proto = 'tcp'),
e AS (SELECT make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % 600000000) AS window_start, host FROM c)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS n
FROM e GROUP BY window_start, host
"""
SIZE_HISTOGRAM_SQL = """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS window_start,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) + INTERVAL 10 MINUTE AS window_end,
       resp_h AS host, payload_len AS size, count(*) AS n
FROM packet_log
WHERE resp_p = 443 AND proto = 'tcp' AND NOT is_orig AND payload_len NOT IN (0, 16406)
GROUP BY ALL
"""
TOP_SIZES_SQL = f"""
WITH h AS ({SIZE_HISTOGRAM_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start, host ORDER BY n DESC, size) AS INT) AS rank
      FROM h)
SELECT window_start, window_end, host, rank, size, n, CAST(0 AS BIGINT) AS epsilon FROM r WHERE rank <= 10
"""
SIZE_BANDS_SQL = f"""
WITH h AS ({SIZE_HISTOGRAM_SQL})
SELECT a.window_start, a.window_end, a.host, a.size, CAST(sum(o.n) AS BIGINT) AS n, count(*) AS n_sizes
FROM h a JOIN h o ON a.window_start = o.window_start AND a.host = o.host
                 AND o.size BETWEEN a.size - 100 AND a.size + 100
GROUP BY ALL
"""
BEST_BAND_SQL = f"""
WITH b AS ({SIZE_BANDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, host ORDER BY n DESC, size) AS rk
      FROM b WHERE n >= 750)
SELECT window_start, window_end, host, size, n, n_sizes FROM r WHERE rk = 1
"""
