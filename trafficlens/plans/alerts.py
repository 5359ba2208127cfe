"""Jobs that combine detectors: every detector in one pass per table, every
watched service, per-host rollups, threshold sweeps, consistency laws,
offset epochs and short-connection shares.

Each input table is scanned once for all the detectors that use it:

* connections are filtered to the service, de-duplicated by ``uid`` and
  counted once per orientation into (connections, short, unknown-duration)
  per host and epoch;
* packets are filtered to the service and counted per orientation, host,
  epoch and *size key* in one partial aggregate, where the size key is the
  payload length of informative responses and NULL otherwise. Packet counts
  are sums over that aggregate and the size histogram is its non-NULL part,
  so the packet table feeds three detector families through one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import epoch_bounds
from trafficlens.functions.sizing import broadcast_if_small
from trafficlens.operators.epochs import oriented
from trafficlens.operators.filters import is_short, service_traffic, unique_connections
from trafficlens.operators.sizes import best_band, size_bands, top_sizes
from trafficlens.plans.detectors import DETECTORS
from trafficlens.plans.notices import to_notices, write_notice_log
from trafficlens.session import ensure_checkpoint_dir, run_dir
from trafficlens.sources.tables import read_conn_log, read_packet_log, read_watched_services

ORIENTED = ["window_start", "window_end", "orientation", "host"]
ALERT_COLUMNS = ["detector", "window_start", "window_end", "host", "n", "size", "n_sizes", "epsilon"]
SUFFIX = {"destination": "dest", "origin": "orig"}
MAX_SERVICES = 10_000


def _detector_name(family: str) -> F.Column:
    return F.concat(F.lit(family + "_"), F.when(F.col("orientation") == "destination", "dest").otherwise("orig"))


def connection_stats(conns: DataFrame, *, orientations: Sequence[str] = ("destination", "origin"),
                     epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
                     max_us: int = config.SHORT_CONN_MAX_US, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per orientation, host and epoch: ``conns``, ``short`` and ``unknown`` (NULL duration).

    ``conns`` must already be restricted to the traffic of interest.
    Connections count once per ``uid`` (per extra key, if any).
    """
    keys = list(extra_keys)
    base = conns.select(*keys, "uid", "end_ts", "orig_h", "resp_h", "duration_us")
    base = base.dropDuplicates([*keys, "uid"]) if keys else unique_connections(base)
    start, end = epoch_bounds("end_ts", epoch, offset)
    rows = (base.select(*keys, "end_ts", "duration_us", F.explode(oriented(base, orientations)).alias("o"))
            .filter(F.col("o.host").isNotNull() & F.col("end_ts").isNotNull()))
    return (rows.groupBy(*keys, start.alias("window_start"), end.alias("window_end"),
                         F.col("o.orientation").alias("orientation"), F.col("o.host").alias("host"))
            .agg(F.count(F.lit(1)).alias("conns"), F.count_if(is_short(max_us)).alias("short"),
                 F.count_if(F.col("duration_us").isNull()).alias("unknown")))


def packet_stats(packets: DataFrame, *, epoch: str = config.EPOCH, offset: str = config.EPOCH_OFFSET,
                 full_len: int = config.FULL_PACKET_LEN, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Packets per orientation, host, epoch and size key (payload length of informative responses, else NULL)."""
    informative = F.coalesce(~F.col("is_orig") & ~F.col("payload_len").isin(0, full_len), F.lit(False))
    rows = packets.select(*extra_keys, "ts", F.when(informative, F.col("payload_len")).alias("size"),
                          F.explode(oriented(packets)).alias("o"))
    rows = rows.filter(F.col("o.host").isNotNull() & F.col("ts").isNotNull())
    start, end = epoch_bounds("ts", epoch, offset)
    return (rows.groupBy(*extra_keys, start.alias("window_start"), end.alias("window_end"),
                         F.col("o.orientation").alias("orientation"), F.col("o.host").alias("host"), "size")
            .agg(F.count(F.lit(1)).alias("n")))


def shared_packet_stats(packets: DataFrame, **kwargs) -> DataFrame:
    """:func:`packet_stats`, checkpointed, for plans that derive several detectors from it.

    Without it every consumer would rescan the packet log (the largest
    table): the optimizer pushes each consumer's own filter below the
    aggregate, so the shuffles differ and cannot be reused. The checkpoint
    holds one row per orientation, host, epoch and size key, far fewer than
    the packets, in the session's reliable checkpoint folder.
    """
    ensure_checkpoint_dir(packets.sparkSession)
    return packet_stats(packets, **kwargs).checkpoint()


def pad_alert_columns(df: DataFrame) -> DataFrame:
    """Alerts in the shared column order, size columns NULL where a detector has none."""
    for c in ("size", "n_sizes", "epsilon"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("long"))
    return df.select(*ALERT_COLUMNS)


def all_detectors(conns: DataFrame, packets: DataFrame, *, port: int = config.SERVICE_PORT,
                  proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH,
                  count_threshold: int = config.COUNT_THRESHOLD, size_threshold: int = config.SIZE_THRESHOLD,
                  k: int = config.TOP_SIZES, deviation: int = config.SIZE_DEVIATION) -> DataFrame:
    """Alerts of all ten detectors in one table, ``detector`` naming each."""
    cs = connection_stats(conns.filter(service_traffic(port, proto)), epoch=epoch)
    conn_alerts = cs.select("window_start", "window_end", "host", F.explode(F.array(
        F.struct(_detector_name("conn_count").alias("detector"), F.col("conns").alias("n")),
        F.struct(_detector_name("short_conn").alias("detector"), F.col("short").alias("n")))).alias("a"))
    conn_alerts = conn_alerts.select("a.detector", "window_start", "window_end", "host", "a.n").filter(
        F.col("n") >= F.lit(count_threshold))
    ps = shared_packet_stats(packets.filter(service_traffic(port, proto)), epoch=epoch)
    return pad_alert_columns(conn_alerts).unionByName(packet_alerts(ps, count_threshold, size_threshold, k, deviation))


def packet_alerts(stats: DataFrame, count_threshold: int = config.COUNT_THRESHOLD,
                  size_threshold: int = config.SIZE_THRESHOLD, k: int = config.TOP_SIZES,
                  deviation: int = config.SIZE_DEVIATION) -> DataFrame:
    """Alerts of the six packet detectors, from counts per orientation, host, epoch and size key."""
    pkt_alerts = (stats.groupBy(*ORIENTED).agg(F.sum("n").alias("n"))
                  .filter(F.col("n") >= F.lit(count_threshold))
                  .select(_detector_name("packet_count").alias("detector"), "window_start", "window_end", "host", "n"))
    hist = stats.filter(F.col("size").isNotNull())
    equal = (top_sizes(hist, k, min_count=size_threshold, group=ORIENTED)
             .select(_detector_name("equal_sized").alias("detector"), "window_start", "window_end", "host",
                     "n", "size", "epsilon"))
    similar = (best_band(size_bands(hist, deviation, ORIENTED), size_threshold, ORIENTED)
               .select(_detector_name("similar_sized").alias("detector"), "window_start", "window_end", "host",
                       "n", "size", "n_sizes"))
    return pad_alert_columns(pkt_alerts).unionByName(pad_alert_columns(equal)).unionByName(pad_alert_columns(similar))


def run_all_detector_alerts(spark: SparkSession, data_dir: str, notice_dir: str | None = None) -> DataFrame:
    """All ten detectors over the whole tables; alerts stored and appended to the notice log."""
    alerts = all_detectors(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir))
    base = run_dir(spark, "all_detector_alerts")
    alerts.write.mode("overwrite").parquet(f"{base}/alerts")
    stored = spark.read.parquet(f"{base}/alerts")
    write_notice_log(to_notices(stored), notice_dir or f"{base}/notices")
    return stored


def multi_service(conns: DataFrame, packets: DataFrame, services: DataFrame, *, epoch: str = config.EPOCH,
                  threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """The six count detectors for every watched service, ``watched`` naming each.

    The service table is joined by (port, protocol) as a broadcast after a
    size check, so the traffic tables are not shuffled for the join.
    """
    svc = broadcast_if_small(services.select(F.col("service").alias("watched"), F.col("port").alias("_port"),
                                             F.col("proto").alias("_proto")), MAX_SERVICES)
    c = conns.select("uid", "end_ts", "orig_h", "resp_h", "resp_p", "proto", "duration_us")
    c = c.join(svc, (c["resp_p"] == svc["_port"]) & (c["proto"] == svc["_proto"]))
    cs = connection_stats(c.select("watched", "uid", "end_ts", "orig_h", "resp_h", "duration_us"), epoch=epoch,
                          extra_keys=["watched"])
    conn_alerts = cs.select("watched", "window_start", "window_end", "host", F.explode(F.array(
        F.struct(_detector_name("conn_count").alias("detector"), F.col("conns").alias("n")),
        F.struct(_detector_name("short_conn").alias("detector"), F.col("short").alias("n")))).alias("a"))
    conn_alerts = conn_alerts.select("watched", "a.detector", "window_start", "window_end", "host", "a.n")
    p = packets.select("ts", "orig_h", "resp_h", "resp_p", "proto")
    p = p.join(svc, (p["resp_p"] == svc["_port"]) & (p["proto"] == svc["_proto"])).select(
        "watched", "ts", "orig_h", "resp_h")
    start, end = epoch_bounds("ts", epoch)
    rows = p.select("watched", "ts", F.explode(oriented(p)).alias("o")).filter(
        F.col("o.host").isNotNull() & F.col("ts").isNotNull())
    pkt_alerts = (rows.groupBy("watched", start.alias("window_start"), end.alias("window_end"),
                               F.col("o.orientation").alias("orientation"), F.col("o.host").alias("host"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select("watched", _detector_name("packet_count").alias("detector"), "window_start",
                          "window_end", "host", "n"))
    out = conn_alerts.unionByName(pkt_alerts).filter(F.col("n") >= F.lit(threshold))
    return out.withColumnRenamed("watched", "service")


def run_multi_service_alerts(spark: SparkSession, data_dir: str, notice_dir: str | None = None) -> DataFrame:
    """Connection, packet and short-connection detectors for every watched service."""
    alerts = multi_service(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir),
                           read_watched_services(spark, data_dir))
    base = run_dir(spark, "multi_service_alerts")
    alerts.write.mode("overwrite").parquet(f"{base}/alerts")
    stored = spark.read.parquet(f"{base}/alerts")
    write_notice_log(to_notices(stored, F.col("service")), notice_dir or f"{base}/notices")
    return stored


def alert_host_rollup(alerts: DataFrame, epoch: str = config.EPOCH) -> DataFrame:
    """Per host: alerts, distinct epochs, sorted detectors, first/last epoch and the longest run of epochs.

    The run is a gaps-and-islands count over the host's distinct alerting
    epochs, which are bounded by the number of epochs in the time span.
    """
    from trafficlens.functions import interval_micros

    length = interval_micros(epoch)
    # Read twice below (totals and runs); computed once.
    ensure_checkpoint_dir(alerts.sparkSession)
    alerts = alerts.select("host", "detector", "window_start").checkpoint()
    per_host = alerts.groupBy("host").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("window_start").alias("epochs"),
        F.sort_array(F.collect_set("detector")).alias("detectors"),
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"))
    epochs = alerts.select("host", "window_start").distinct()
    idx = (F.unix_micros("window_start") / F.lit(length)).cast("long")
    island = idx - F.row_number().over(Window.partitionBy("host").orderBy("window_start"))
    runs = (epochs.withColumn("_island", island).groupBy("host", "_island").agg(F.count(F.lit(1)).alias("_run"))
            .groupBy("host").agg(F.max("_run").alias("max_run")))
    return per_host.join(runs, "host").select("host", "alerts", "epochs", "detectors", "first_window",
                                              "last_window", "max_run")


def run_alert_host_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts each host raised, from which detectors, over which epochs."""
    return alert_host_rollup(all_detectors(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir)))


def traffic_epochs(conns: DataFrame, packets: DataFrame, epoch: str = config.EPOCH,
                   offset: str = config.EPOCH_OFFSET) -> DataFrame:
    """Distinct ``window_start`` of every epoch with traffic (connection end or packet time).

    A partial (map-side) distinct: each map task ships one row per epoch it
    saw, so the result is bounded by the number of epochs, not the rows.
    """
    times = conns.select(F.col("end_ts").alias("ts")).unionByName(packets.select("ts"))
    start, _ = epoch_bounds("ts", epoch, offset)
    return times.filter(F.col("ts").isNotNull()).select(start.alias("window_start")).distinct()


def alert_epoch_timeline(alerts: DataFrame, epochs: DataFrame, detectors: Sequence[str], *,
                         epoch: str = config.EPOCH) -> DataFrame:
    """Per detector and traffic epoch: ``alerts`` (alert rows) and ``hosts``, zero where none fired.

    The grid is the traffic epochs times the detector list, generated by
    exploding the list on each epoch row (no cross join). Epochs come from
    the data rather than a min-to-max range, so one stray time stamp cannot
    inflate the grid, and every grid row stands for observed traffic.
    """
    from trafficlens.functions import interval_micros

    length = interval_micros(epoch)
    grid = epochs.select(F.explode(F.array(*[F.lit(d) for d in detectors])).alias("detector"), "window_start")
    counts = alerts.groupBy("detector", "window_start").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("host").alias("hosts"))
    return (grid.join(counts, ["detector", "window_start"], "left")
            .select("detector", "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
                    F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("hosts", F.lit(0)).alias("hosts")))


def run_alert_epoch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerting hosts of each of the ten detectors in every epoch with traffic."""
    conns, packets = read_conn_log(spark, data_dir), read_packet_log(spark, data_dir)
    return alert_epoch_timeline(all_detectors(conns, packets), traffic_epochs(conns, packets), list(DETECTORS))


def short_conn_share(conns: DataFrame, key: str = "resp_h", *, port: int = config.SERVICE_PORT,
                     proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH) -> DataFrame:
    """Per host and epoch: service connections, short ones, unknown durations and the short share."""
    orientation = "destination" if key == "resp_h" else "origin"
    cs = connection_stats(conns.filter(service_traffic(port, proto)), orientations=(orientation,), epoch=epoch)
    return cs.select("window_start", "window_end", "host", "conns", "short", "unknown",
                     (F.col("short") / F.col("conns")).alias("share"))


def run_short_conn_share(spark: SparkSession, data_dir: str, key: str = "resp_h") -> DataFrame:
    """Share of short service connections per host and epoch."""
    return short_conn_share(read_conn_log(spark, data_dir), key)


COUNT_SWEEP = (5, 10, 20, 50, 100)
SIZE_SWEEP = (250, 500, 750, 1000)


def threshold_sweep(conns: DataFrame, packets: DataFrame, count_thresholds: Sequence[int] = COUNT_SWEEP,
                    size_thresholds: Sequence[int] = SIZE_SWEEP, *, port: int = config.SERVICE_PORT,
                    proto: str = config.SERVICE_PROTO) -> DataFrame:
    """Alerts, hosts and epochs of every detector at every threshold; zero counts included.

    Candidates are computed once below the smallest threshold; each
    candidate is then compared with every threshold. The best size band of
    a host and epoch does not depend on the threshold (it alerts when its
    count reaches it), and ranking sizes by count commutes with a count
    threshold, so one candidate set serves all thresholds.
    """
    spark = conns.sparkSession
    cs = connection_stats(conns.filter(service_traffic(port, proto)))
    cand_conn = cs.select("window_start", "host", F.explode(F.array(
        F.struct(_detector_name("conn_count").alias("detector"), F.col("conns").alias("n")),
        F.struct(_detector_name("short_conn").alias("detector"), F.col("short").alias("n")))).alias("a"))
    cand_conn = cand_conn.select("a.detector", "window_start", "host", "a.n")
    ps = shared_packet_stats(packets.filter(service_traffic(port, proto)))
    cand_pkt = ps.groupBy(*ORIENTED).agg(F.sum("n").alias("n")).select(
        _detector_name("packet_count").alias("detector"), "window_start", "host", "n")
    hist = ps.filter(F.col("size").isNotNull())
    low = min(size_thresholds) if size_thresholds else 0
    cand_equal = top_sizes(hist, config.TOP_SIZES, min_count=low, group=ORIENTED).select(
        _detector_name("equal_sized").alias("detector"), "window_start", "host", "n")
    cand_similar = best_band(size_bands(hist, config.SIZE_DEVIATION, ORIENTED), low, ORIENTED).select(
        _detector_name("similar_sized").alias("detector"), "window_start", "host", "n")
    counts = F.array(*[F.lit(int(t)) for t in count_thresholds]) if count_thresholds else F.array().cast("array<int>")
    sizes = F.array(*[F.lit(int(t)) for t in size_thresholds]) if size_thresholds else F.array().cast("array<int>")
    cands = (cand_conn.unionByName(cand_pkt).withColumn("threshold", F.explode(counts))
             .unionByName(cand_equal.unionByName(cand_similar).withColumn("threshold", F.explode(sizes))))
    hits = (cands.filter(F.col("n") >= F.col("threshold"))
            .groupBy("detector", "threshold")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("host").alias("hosts"),
                 F.count_distinct("window_start").alias("epochs")))
    families_count = ["conn_count", "packet_count", "short_conn"]
    families_size = ["equal_sized", "similar_sized"]
    grid = [(f"{f}_{s}", int(t)) for f in families_count for s in ("dest", "orig") for t in count_thresholds]
    grid += [(f"{f}_{s}", int(t)) for f in families_size for s in ("dest", "orig") for t in size_thresholds]
    grid_df = F.broadcast(spark.createDataFrame(grid, "detector string, threshold int"))
    out = grid_df.join(hits, ["detector", "threshold"], "left")
    return out.select("detector", F.col("threshold").cast("long").alias("threshold"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("alerts", "hosts", "epochs")])


def run_threshold_sweep(spark: SparkSession, data_dir: str, count_thresholds: Sequence[int] = COUNT_SWEEP,
                        size_thresholds: Sequence[int] = SIZE_SWEEP) -> DataFrame:
    """For tuning: alerts and hosts of each detector at several thresholds."""
    return threshold_sweep(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir), count_thresholds,
                           size_thresholds)


PAIRS = [
    ("equal_in_similar_dest", "equal_sized_dest", "similar_sized_dest"),
    ("equal_in_similar_orig", "equal_sized_orig", "similar_sized_orig"),
    ("short_in_conn_dest", "short_conn_dest", "conn_count_dest"),
    ("short_in_conn_orig", "short_conn_orig", "conn_count_orig"),
]


def detector_consistency(alerts: DataFrame) -> DataFrame:
    """For each law pair: distinct epoch-host pairs of the narrower detector and those missing from the wider."""
    # Read three times below; the alert keys are few next to the traffic they came from.
    ensure_checkpoint_dir(alerts.sparkSession)
    keyed = alerts.select("detector", "window_start", "host").distinct().checkpoint()
    pairs = keyed.sparkSession.createDataFrame(PAIRS, "pair string, narrow string, wide string")
    pairs = F.broadcast(pairs)
    narrow = keyed.join(pairs, keyed["detector"] == pairs["narrow"]).select("pair", "wide", "window_start", "host")
    wide = keyed.select(F.col("detector").alias("wide"), "window_start", "host")
    missing = narrow.join(wide, ["wide", "window_start", "host"], "left_anti").groupBy("pair").agg(
        F.count(F.lit(1)).alias("violations"))
    left = narrow.groupBy("pair").agg(F.count(F.lit(1)).alias("left"))
    out = pairs.select("pair").join(left, "pair", "left").join(missing, "pair", "left")
    return out.select("pair", F.coalesce("left", F.lit(0)).cast("long").alias("left"),
                      F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def run_detector_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the subset laws between detectors on live data."""
    return detector_consistency(all_detectors(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir)))


OFFSET = "538511133 microseconds"  # 8 min 58.511133 s


def epoch_offset_alerts(conns: DataFrame, offset: str = OFFSET, *, port: int = config.SERVICE_PORT,
                        proto: str = config.SERVICE_PROTO, epoch: str = config.EPOCH,
                        threshold: int = config.COUNT_THRESHOLD) -> DataFrame:
    """Connection-count alerts, both orientations, on epochs aligned to ``offset``."""
    cs = connection_stats(conns.filter(service_traffic(port, proto)), epoch=epoch, offset=offset)
    return cs.filter(F.col("conns") >= F.lit(threshold)).select(
        "orientation", "window_start", "window_end", "host", F.col("conns").alias("n"))


def run_epoch_offset_alerts(spark: SparkSession, data_dir: str, offset: str = OFFSET) -> DataFrame:
    """Connection-count alerts on epochs that start at an arbitrary offset."""
    return epoch_offset_alerts(read_conn_log(spark, data_dir), offset)


def run_to_notices(spark: SparkSession, data_dir: str, notice_dir: str | None = None) -> DataFrame:
    """The ten detectors' alerts rendered as notice rows, also written as a notice log."""
    alerts = all_detectors(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir))
    base = run_dir(spark, "notices")
    to_notices(alerts).write.mode("overwrite").parquet(f"{base}/rows")
    notices = spark.read.parquet(f"{base}/rows")
    write_notice_log(notices, notice_dir or f"{base}/log")
    return notices


# Reference SQL (DuckDB) of the combined jobs at their defaults.

def _all_detectors_sql() -> str:
    from trafficlens.plans.detectors import DETECTORS, detector_sql

    parts = []
    for name in DETECTORS:
        size = "size" if name.startswith(("equal", "similar")) else "CAST(NULL AS BIGINT)"
        n_sizes = "n_sizes" if name.startswith("similar") else "CAST(NULL AS BIGINT)"
        eps = "epsilon" if name.startswith("equal") else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT '{name}' AS detector, window_start, window_end, host, n, {size} AS size, "
                     f"{n_sizes} AS n_sizes, {eps} AS epsilon FROM ({detector_sql(name)})")
    return "\nUNION ALL\n".join(parts)


ALL_DETECTORS_SQL = _all_detectors_sql()

TO_NOTICES_SQL = f"""
SELECT window_end AS ts, detector || '::Brute_Forcing' AS note,
       host || ' appears to be brute-forcing/brute-forced HTTPS (seen ' || CASE
         WHEN starts_with(detector, 'conn_count') THEN printf('%f', CAST(n AS DOUBLE)) || ' connections'
         WHEN starts_with(detector, 'packet_count') THEN printf('%f', CAST(n AS DOUBLE)) || ' packets'
         WHEN starts_with(detector, 'short_conn') THEN printf('%f', CAST(n AS DOUBLE)) || ' short connections'
         WHEN starts_with(detector, 'equal_sized')
           THEN printf('%d[+-%d] equal-sized responses of TCP size %d', n, epsilon, size)
         ELSE printf('%d similar-sized responses of %d different TCP sizes around %d', n, n_sizes, size)
       END || ').' AS msg,
       host AS src, 'Notice::ACTION_LOG' AS actions, CAST(3600.0 AS DOUBLE) AS suppress_for
FROM ({ALL_DETECTORS_SQL})
"""

MULTI_SERVICE_SQL = """
WITH c AS (SELECT DISTINCT s.service, c.uid, c.end_ts, c.orig_h, c.resp_h, c.duration_us
           FROM conn_log c JOIN watched_services s ON c.resp_p = s.port AND c.proto = s.proto),
co AS (SELECT service, end_ts, duration_us, 'dest' AS o, resp_h AS host FROM c
       UNION ALL SELECT service, end_ts, duration_us, 'orig', orig_h FROM c),
cw AS (SELECT service, o, host, duration_us,
              make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % 600000000) AS window_start
       FROM co WHERE host IS NOT NULL AND end_ts IS NOT NULL),
conn AS (SELECT service, 'conn_count_' || o AS detector, window_start, host, count(*) AS n
         FROM cw GROUP BY service, o, window_start, host
         UNION ALL
         SELECT service, 'short_conn_' || o, window_start, host,
                count(*) FILTER (WHERE duration_us <= 1000000)
         FROM cw GROUP BY service, o, window_start, host),
p AS (SELECT s.service, p.ts, p.orig_h, p.resp_h
      FROM packet_log p JOIN watched_services s ON p.resp_p = s.port AND p.proto = s.proto),
po AS (SELECT service, ts, 'dest' AS o, resp_h AS host FROM p UNION ALL SELECT service, ts, 'orig', orig_h FROM p),
pk AS (SELECT service, 'packet_count_' || o AS detector,
              make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS window_start, host, count(*) AS n
       FROM po WHERE host IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT service, detector, window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, CAST(n AS BIGINT) AS n
FROM (SELECT * FROM conn UNION ALL SELECT * FROM pk) WHERE n >= 10
"""

ALERT_HOST_ROLLUP_SQL = f"""
WITH a AS ({ALL_DETECTORS_SQL}),
e AS (SELECT DISTINCT host, window_start FROM a),
i AS (SELECT host, epoch_us(window_start) // 600000000
                   - row_number() OVER (PARTITION BY host ORDER BY window_start) AS isl FROM e),
r AS (SELECT host, max(c) AS max_run FROM (SELECT host, isl, count(*) AS c FROM i GROUP BY ALL) GROUP BY host)
SELECT a.host, count(*) AS alerts, count(DISTINCT window_start) AS epochs,
       list_sort(list_distinct(list(detector))) AS detectors,
       min(window_start) AS first_window, max(window_start) AS last_window, any_value(r.max_run) AS max_run
FROM a JOIN r ON a.host = r.host GROUP BY a.host
"""

ALERT_EPOCH_TIMELINE_SQL = f"""
WITH a AS ({ALL_DETECTORS_SQL}),
t AS (SELECT epoch_us(end_ts) AS us FROM conn_log UNION ALL SELECT epoch_us(ts) FROM packet_log),
e AS (SELECT DISTINCT us - us % 600000000 AS us FROM t WHERE us IS NOT NULL),
d AS (SELECT detector FROM (VALUES {", ".join(f"('{d}')" for d in DETECTORS)}) v(detector)),
g AS (SELECT detector, make_timestamp(us) AS window_start FROM d, e)
SELECT g.detector, g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end,
       count(a.host) AS alerts, count(DISTINCT a.host) AS hosts
FROM g LEFT JOIN a ON a.detector = g.detector AND a.window_start = g.window_start
GROUP BY g.detector, g.window_start
"""

SHORT_CONN_SHARE_SQL = """
WITH c AS (SELECT DISTINCT uid, end_ts, resp_h AS host, duration_us FROM conn_log
           WHERE resp_p = 443 AND proto = 'tcp'),
w AS (SELECT make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % 600000000) AS window_start, host, duration_us
      FROM c WHERE host IS NOT NULL AND end_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS conns,
       count(*) FILTER (WHERE duration_us <= 1000000) AS short,
       count(*) FILTER (WHERE duration_us IS NULL) AS unknown,
       short / conns AS share
FROM w GROUP BY window_start, host
"""


def _threshold_sweep_sql() -> str:
    from trafficlens.plans.detectors import DETECTORS, detector_sql

    parts = []
    for name in DETECTORS:
        sql = (detector_sql(name).replace("HAVING count(*) >= 10", "")
               .replace("AND n >= 750", "").replace("WHERE n >= 750", ""))
        parts.append(f"SELECT '{name}' AS detector, window_start, host, n FROM ({sql})")
    cand = "\nUNION ALL\n".join(parts)
    grid = []
    for name in DETECTORS:
        ts = SIZE_SWEEP if name.startswith(("equal", "similar")) else COUNT_SWEEP
        grid += [f"('{name}', {t})" for t in ts]
    return f"""
WITH cand AS ({cand}),
g AS (SELECT * FROM (VALUES {', '.join(grid)}) t(detector, threshold))
SELECT g.detector, CAST(g.threshold AS BIGINT) AS threshold, count(c.n) AS alerts,
       count(DISTINCT c.host) AS hosts, count(DISTINCT c.window_start) AS epochs
FROM g LEFT JOIN cand c ON c.detector = g.detector AND c.n >= g.threshold
GROUP BY g.detector, g.threshold
"""


THRESHOLD_SWEEP_SQL = _threshold_sweep_sql()

DETECTOR_CONSISTENCY_SQL = f"""
WITH a AS (SELECT DISTINCT detector, window_start, host FROM ({ALL_DETECTORS_SQL})),
p AS (SELECT * FROM (VALUES {', '.join(f"('{p}', '{n}', '{w}')" for p, n, w in PAIRS)}) t(pair, narrow, wide))
SELECT p.pair, count(n.host) AS "left", count(n.host) FILTER (WHERE w.host IS NULL) AS violations
FROM p LEFT JOIN a n ON n.detector = p.narrow
       LEFT JOIN a w ON w.detector = p.wide AND w.window_start = n.window_start AND w.host = n.host
GROUP BY p.pair
"""

EPOCH_OFFSET_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT uid, end_ts, resp_h, orig_h FROM conn_log WHERE resp_p = 443 AND proto = 'tcp'),
x AS (SELECT 'destination' AS orientation, resp_h AS host, end_ts FROM c
      UNION ALL SELECT 'origin', orig_h, end_ts FROM c),
w AS (SELECT orientation, host,
             make_timestamp(epoch_us(end_ts) - (epoch_us(end_ts) - 538511133) % 600000000) AS window_start
      FROM x WHERE host IS NOT NULL AND end_ts IS NOT NULL)
SELECT orientation, window_start, window_start + INTERVAL 10 MINUTE AS window_end, host, count(*) AS n
FROM w GROUP BY ALL HAVING count(*) >= 10
"""
