"""Guessed logins: failed and successful logins from the monitor's ssh, ftp and kerberos logs.

The longest run of failures is found without sorting all logins of a host
in one task. Runs are numbered within an hour, and the successes of earlier
hours are added to these numbers. The parts of a run that lasts over several
hours then share a number and are added up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions import epoch_bounds
from trafficlens.session import ensure_checkpoint_dir
from trafficlens.sources.monitor_logs import file_headers, kind_schema, kind_sql, parsed_lines, typed_rows
from trafficlens.sources.tables import read_monitor_lines

LOGIN_KINDS = ("ssh", "ftp", "kerberos")
# Replies of a file server to a password: accepted and refused.
FTP_ACCEPTED, FTP_REFUSED = 230, 530
# The ticket service's normal first answer, which asks the client to prove who it is.
FIRST_ANSWER = "KDC_ERR_PREAUTH_REQUIRED"
KEY = ["service", "orientation", "host"]


def login_outcome(kind: str) -> Column:
    """Whether a row of a log is a successful login; NULL if it is none."""
    if kind == "ssh":
        return F.col("auth_success")
    if kind == "ftp":
        return F.when(F.col("reply_code").isin(FTP_ACCEPTED, FTP_REFUSED), F.col("reply_code") == FTP_ACCEPTED)
    failed = F.coalesce(F.col("error_msg") != FIRST_ANSWER, F.lit(True))
    return F.when((F.col("request_type") == "AS") & (F.col("success") | failed), F.col("success"))


def read_logins(lines: DataFrame) -> DataFrame:
    """Logins of all three services from raw log lines: ``service``, ``ts``, both hosts, ``ok`` and the line's place."""
    headers = file_headers(lines).checkpoint()
    parsed = parsed_lines(lines, headers)
    logins = []
    for kind in LOGIN_KINDS:
        rows = typed_rows(parsed, kind, kind_schema(headers, kind))
        logins.append(rows.select(F.lit(kind).alias("service"), "ts", "log_path", "line_no", "id_orig_h", "id_resp_h",
                                  login_outcome(kind).alias("ok")))
    return reduce(DataFrame.union, logins).dropna(subset=["ts", "id_orig_h", "id_resp_h", "ok"])


def login_failures(logins: DataFrame, chunk: str = "1 hour") -> DataFrame:
    """Failures, successes, peers and the longest run of failures of every host with a failure.

    One row per service, orientation (``destination``: servers, ``origin``:
    clients) and host. A run is broken by a success of the same host only;
    logins at the same time count in the order of their log lines.
    """
    ends = F.array(F.struct(F.lit("destination").alias("orientation"), F.col("id_resp_h").alias("host"), F.col("id_orig_h").alias("peer")),
                   F.struct(F.lit("origin").alias("orientation"), F.col("id_orig_h").alias("host"), F.col("id_resp_h").alias("peer")))
    rows = logins.select("service", "ts", "log_path", "line_no", "ok", F.explode(ends).alias("e")).select(
        "service", "e.*", "ts", "log_path", "line_no", "ok")
    failed = ~F.col("ok")
    totals = rows.groupBy(*KEY).agg(
        F.count_if(failed).alias("failures"), F.count_if("ok").alias("successes"),
        F.count_distinct(F.when(failed, F.col("peer"))).alias("peers"),
        F.min(F.when(failed, F.col("ts"))).alias("first_failure"), F.max(F.when(failed, F.col("ts"))).alias("last_failure"))

    start, _ = epoch_bounds("ts", chunk)
    in_order = Window.partitionBy(*KEY, "chunk").orderBy("ts", "log_path", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("chunk", start).withColumn("run", F.sum(F.col("ok").cast("long")).over(in_order))
    # Read twice: for the runs, and for the successes of each chunk.
    runs = numbered.groupBy(*KEY, "chunk", "run").agg(F.count_if(failed).alias("length")).checkpoint()
    earlier = Window.partitionBy(*KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.groupBy(*KEY, "chunk").agg(F.max("run").alias("ok")).select(
        *KEY, "chunk", F.coalesce(F.sum("ok").over(earlier), F.lit(0)).alias("before"))
    whole = runs.join(before, [*KEY, "chunk"]).groupBy(*KEY, (F.col("run") + F.col("before")).alias("run")).agg(
        F.sum("length").alias("length"))
    longest = whole.groupBy(*KEY).agg(F.max("length").alias("longest_run"))
    return totals.where("failures > 0").join(longest, KEY)


def run_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and successful logins per server and per client, from the raw monitor logs."""
    ensure_checkpoint_dir(spark)
    return login_failures(read_logins(read_monitor_lines(spark, data_dir)).checkpoint())


# Reference SQL (DuckDB): runs by a plain window over each host.
LOGIN_FAILURES_SQL = f"""
WITH l AS (
  SELECT 'ssh' AS service, ts, log_path, line_no, id_orig_h AS o, id_resp_h AS r, auth_success AS ok FROM ({kind_sql("ssh")})
  UNION ALL
  SELECT 'ftp', ts, log_path, line_no, id_orig_h, id_resp_h, reply_code = 230 FROM ({kind_sql("ftp")}) WHERE reply_code IN (230, 530)
  UNION ALL
  SELECT 'kerberos', ts, log_path, line_no, id_orig_h, id_resp_h, success FROM ({kind_sql("kerberos")})
  WHERE request_type = 'AS' AND (success OR error_msg IS DISTINCT FROM 'KDC_ERR_PREAUTH_REQUIRED')),
e AS (SELECT service, 'destination' AS orientation, r AS host, o AS peer, ts, log_path, line_no, ok FROM l
      WHERE ts IS NOT NULL AND o IS NOT NULL AND r IS NOT NULL AND ok IS NOT NULL
      UNION ALL SELECT service, 'origin', o, r, ts, log_path, line_no, ok FROM l
      WHERE ts IS NOT NULL AND o IS NOT NULL AND r IS NOT NULL AND ok IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY service, orientation, host ORDER BY ts, log_path, line_no
                                                 ROWS UNBOUNDED PRECEDING) AS run FROM e),
r AS (SELECT service, orientation, host, run, count(*) FILTER (WHERE NOT ok) AS c FROM n GROUP BY ALL),
m AS (SELECT service, orientation, host, max(c) AS longest_run FROM r GROUP BY ALL)
SELECT e.service, e.orientation, e.host, count(*) FILTER (WHERE NOT ok) AS failures, count(*) FILTER (WHERE ok) AS successes,
       count(DISTINCT peer) FILTER (WHERE NOT ok) AS peers, min(ts) FILTER (WHERE NOT ok) AS first_failure,
       max(ts) FILTER (WHERE NOT ok) AS last_failure, any_value(longest_run) AS longest_run
FROM e JOIN m USING (service, orientation, host) GROUP BY ALL HAVING count(*) FILTER (WHERE NOT ok) > 0
"""
