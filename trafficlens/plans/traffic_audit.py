"""Checks that stored traffic is complete before anything is counted in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.filters import unique_connections
from trafficlens.sources.tables import read_conn_log, read_packet_log


def conn_packet_audit(conns: DataFrame, packets: DataFrame) -> DataFrame:
    """Connections whose logged packet counts differ from their rows in the packet log, or that one log lacks.

    Counts of a log without the connection are NULL. Packets are counted
    before the shuffle; both sides are then laid out by ``uid``, which the
    full outer join uses as it is.
    """
    logged = unique_connections(conns.select("uid", F.col("orig_pkts").alias("logged_orig"), F.col("resp_pkts").alias("logged_resp")))
    stored = packets.groupBy("uid").agg(F.count_if(F.col("is_orig")).alias("stored_orig"),
                                        F.count_if(~F.col("is_orig")).alias("stored_resp"))
    both = logged.join(stored, "uid", "full")
    same = F.col("logged_orig").eqNullSafe(F.col("stored_orig")) & F.col("logged_resp").eqNullSafe(F.col("stored_resp"))
    return both.where(~same).select("uid", "logged_orig", "logged_resp", "stored_orig", "stored_resp")


def run_conn_packet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the connection log's packet counts with the packet log."""
    return conn_packet_audit(read_conn_log(spark, data_dir), read_packet_log(spark, data_dir))


# Reference SQL (DuckDB).
CONN_PACKET_AUDIT_SQL = """
WITH c AS (SELECT uid, any_value(orig_pkts) AS lo, any_value(resp_pkts) AS lr FROM conn_log GROUP BY uid),
p AS (SELECT uid, count(*) FILTER (WHERE is_orig) AS so, count(*) FILTER (WHERE NOT is_orig) AS sr FROM packet_log GROUP BY uid)
SELECT coalesce(c.uid, p.uid) AS uid, lo AS logged_orig, lr AS logged_resp, so AS stored_orig, sr AS stored_resp
FROM c FULL JOIN p ON c.uid = p.uid
WHERE lo IS DISTINCT FROM so OR lr IS DISTINCT FROM sr
"""
