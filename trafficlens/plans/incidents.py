"""Alerts turned into cases for triage: incidents of one host, and groups of hosts that attack together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens import config
from trafficlens.functions import epoch_bounds, interval_micros
from trafficlens.operators.filters import filter_service, unique_connections
from trafficlens.operators.groups import connected_groups
from trafficlens.plans.alerts import ALL_DETECTORS_SQL, all_detectors
from trafficlens.session import ensure_checkpoint_dir
from trafficlens.sources.tables import read_all_packets, read_conn_log, read_packet_log

INCIDENT = ["host", "first_window"]


def incident_epochs(alerts: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Each alerting host and epoch with the start of its incident (``first_window``), alert rows and detectors.

    A new incident begins when an alert starts more than ``gap`` after the
    host's previous one. The window runs over a host's alerting epochs, which
    the time span bounds, not over its alerts.
    """
    epochs = alerts.groupBy("host", "window_start").agg(F.count(F.lit(1)).alias("alerts"),
                                                        F.collect_set("detector").alias("detectors"))
    host = Window.partitionBy("host").orderBy("window_start")
    silence = F.unix_micros("window_start") - F.unix_micros(F.lag("window_start").over(host))
    begins = F.when(silence.isNull() | (silence > interval_micros(gap)), F.col("window_start"))
    epochs = epochs.withColumn("begins", begins)
    return epochs.withColumn("first_window", F.max("begins").over(host)).drop("begins")


def peers_by_epoch(conns: DataFrame) -> DataFrame:
    """Service connections by epoch, host at either end and peer at the other: ``n``.

    Connections are counted by both ends first, so a busy server brings one
    row per client and epoch. A host connected to itself is its own peer, once.
    """
    start, _ = epoch_bounds("end_ts")
    ends = (unique_connections(filter_service(conns).select("uid", "end_ts", "orig_h", "resp_h"))
            .groupBy(start.alias("window_start"), "orig_h", "resp_h").agg(F.count(F.lit(1)).alias("n")))
    pairs = F.array_distinct(F.array(F.struct(F.col("orig_h").alias("host"), F.col("resp_h").alias("peer")),
                                     F.struct(F.col("resp_h").alias("host"), F.col("orig_h").alias("peer"))))
    return ends.select("window_start", F.explode(pairs).alias("p"), "n").select("window_start", "p.*", "n")


def incident_report(alerts: DataFrame, conns: DataFrame, gap: str = "1 hour") -> DataFrame:
    """One row per incident: its span, alerts and detectors, and who was at the other end of the host's connections."""
    ensure_checkpoint_dir(alerts.sparkSession)
    epochs = incident_epochs(alerts, gap).checkpoint()
    detectors = F.sort_array(F.array_distinct(F.flatten(F.collect_list("detectors"))))
    incidents = epochs.groupBy(*INCIDENT).agg(F.max("window_start").alias("last_window"), F.sum("alerts").alias("alerts"),
                                              detectors.alias("detectors"))
    peers = (peers_by_epoch(conns).join(epochs.select(*INCIDENT, "window_start"), ["host", "window_start"])
             .groupBy(*INCIDENT, "peer").agg(F.sum("n").alias("n")))
    others = peers.groupBy(*INCIDENT).agg(F.sum("n").alias("conns"), F.count(F.lit(1)).alias("peers"),
                                          F.min_by("peer", F.struct(-F.col("n"), F.col("peer"))).alias("top_peer"))
    return incidents.join(others, INCIDENT, "left").select(
        *INCIDENT, "last_window", "alerts", "detectors", F.coalesce("conns", F.lit(0)).alias("conns"),
        F.coalesce("peers", F.lit(0)).alias("peers"), "top_peer")


def run_incident_report(spark: SparkSession, data_dir: str, gap: str = "1 hour") -> DataFrame:
    """Incidents of all hosts, from the alerts of all ten detectors."""
    conns = read_conn_log(spark, data_dir)
    return incident_report(all_detectors(conns, read_packet_log(spark, data_dir)), conns, gap)


def attack_groups(alerts: DataFrame, conns: DataFrame, packets: DataFrame) -> DataFrame:
    """Alerting hosts of an epoch that exchanged service traffic, directly or through one another.

    One row per epoch and group: ``first_host``, ``hosts``, ``links`` (client
    and server pairs) and ``detectors``. A host without links is a group of
    its own. Traffic is reduced to distinct pairs of hosts per epoch before
    it meets the alerts.
    """
    ensure_checkpoint_dir(alerts.sparkSession)
    hosts = alerts.groupBy("window_start", "host").agg(F.collect_set("detector").alias("detectors")).checkpoint()
    seen = [filter_service(df).select(epoch_bounds(time)[0].alias("window_start"), "orig_h", "resp_h").distinct()
            for df, time in ((conns, "end_ts"), (packets, "ts"))]
    links = seen[0].union(seen[1]).distinct().where("orig_h != resp_h")
    for end in ("orig_h", "resp_h"):
        links = links.join(hosts.select("window_start", F.col("host").alias(end)), ["window_start", end], "left_semi")
    links = links.checkpoint()
    firsts = connected_groups(links, ["window_start"], "orig_h", "resp_h").withColumnRenamed("member", "host").checkpoint()
    placed = hosts.join(firsts, ["window_start", "host"], "left").withColumn("first_host", F.coalesce("first", "host"))
    groups = placed.groupBy("window_start", "first_host").agg(
        F.sort_array(F.collect_list("host")).alias("hosts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("detectors")))).alias("detectors"))
    counts = (links.join(firsts.select("window_start", F.col("host").alias("orig_h"), F.col("first").alias("first_host")),
                         ["window_start", "orig_h"])
              .groupBy("window_start", "first_host").agg(F.count(F.lit(1)).alias("links")))
    return groups.join(counts, ["window_start", "first_host"], "left").select(
        "window_start", "first_host", "hosts", F.coalesce("links", F.lit(0)).alias("links"), "detectors")


def run_attack_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributed attacks over both sensors' packets.

    Packet counts are left out of the alerts, as one ordinary connection can set them off.
    """
    conns, packets = read_conn_log(spark, data_dir), read_all_packets(spark, data_dir)
    alerts = all_detectors(conns, packets).where(~F.col("detector").startswith("packet_count"))
    return attack_groups(alerts, conns, packets)


# Reference SQL (DuckDB) at the defaults.
INCIDENT_REPORT_SQL = f"""
WITH a AS ({ALL_DETECTORS_SQL}),
e AS (SELECT DISTINCT host, window_start FROM a),
g AS (SELECT *, window_start - lag(window_start) OVER (PARTITION BY host ORDER BY window_start) AS gap FROM e),
i AS (SELECT host, window_start, max(CASE WHEN gap IS NULL OR gap > INTERVAL 1 HOUR THEN window_start END)
                                 OVER (PARTITION BY host ORDER BY window_start) AS first_window FROM g),
c AS (SELECT DISTINCT uid, orig_h, resp_h, make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % {interval_micros(config.EPOCH)}) AS w
      FROM conn_log WHERE resp_p = 443 AND proto = 'tcp'),
p AS (SELECT uid, w, orig_h AS host, resp_h AS peer FROM c UNION SELECT uid, w, resp_h, orig_h FROM c),
n AS (SELECT i.host, i.first_window, p.peer, count(*) AS n FROM p JOIN i ON p.host = i.host AND p.w = i.window_start GROUP BY ALL),
t AS (SELECT host, first_window, CAST(sum(n) AS BIGINT) AS conns, count(*) AS peers, first(peer ORDER BY n DESC, peer) AS top_peer
      FROM n GROUP BY ALL)
SELECT i.host, i.first_window, max(a.window_start) AS last_window, count(*) AS alerts,
       list_sort(list_distinct(list(a.detector))) AS detectors, coalesce(any_value(t.conns), 0) AS conns,
       coalesce(any_value(t.peers), 0) AS peers, any_value(t.top_peer) AS top_peer
FROM i JOIN a ON a.host = i.host AND a.window_start = i.window_start
       LEFT JOIN t ON t.host = i.host AND t.first_window = i.first_window
GROUP BY i.host, i.first_window
"""

ATTACK_GROUPS_SQL = f"""
WITH RECURSIVE packet_log AS (SELECT * FROM main.packet_log UNION ALL SELECT * FROM burst_packets),
a AS (SELECT DISTINCT window_start AS w, host, detector FROM ({ALL_DETECTORS_SQL}) WHERE NOT starts_with(detector, 'packet_count')),
s AS (SELECT make_timestamp(epoch_us(end_ts) - epoch_us(end_ts) % {interval_micros(config.EPOCH)}) AS w, orig_h, resp_h
      FROM conn_log WHERE resp_p = 443 AND proto = 'tcp'
      UNION SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % {interval_micros(config.EPOCH)}), orig_h, resp_h
      FROM packet_log WHERE resp_p = 443 AND proto = 'tcp'),
l AS (SELECT DISTINCT s.* FROM s JOIN a x ON x.w = s.w AND x.host = orig_h JOIN a y ON y.w = s.w AND y.host = resp_h
      WHERE orig_h <> resp_h),
n AS (SELECT w, orig_h AS x, resp_h AS y FROM l UNION SELECT w, resp_h, orig_h FROM l),
r AS (SELECT DISTINCT w, host AS x, host AS y FROM a UNION SELECT r.w, r.x, n.y FROM r JOIN n ON n.w = r.w AND n.x = r.y),
g AS (SELECT w, x AS host, min(y) AS first_host FROM r GROUP BY ALL)
SELECT g.w AS window_start, first_host, list_sort(list_distinct(list(g.host))) AS hosts,
       (SELECT count(*) FROM l JOIN g h ON h.w = l.w AND h.host = l.orig_h WHERE l.w = g.w AND h.first_host = g.first_host) AS links,
       list_sort(list_distinct(list(a.detector))) AS detectors
FROM g JOIN a ON a.w = g.w AND a.host = g.host GROUP BY g.w, first_host
"""
