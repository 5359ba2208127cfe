"""Alerts rendered as monitor notices, and the notice log writer.

A notice row carries ``ts`` (the epoch's end), ``note``
(``<detector>::Brute_Forcing``), ``msg``, ``src`` (the alerting host, for
either orientation), ``actions`` and ``suppress_for``. Repeats across
epochs are not suppressed.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens import config

# The header writer runs in Python workers; ship it by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns and types of the monitor's notice log, in order.
NOTICE_FIELDS = [
    ("ts", "time"), ("uid", "string"), ("id.orig_h", "addr"), ("id.orig_p", "port"), ("id.resp_h", "addr"),
    ("id.resp_p", "port"), ("fuid", "string"), ("file_mime_type", "string"), ("file_desc", "string"),
    ("proto", "enum"), ("note", "enum"), ("msg", "string"), ("sub", "string"), ("src", "addr"), ("dst", "addr"),
    ("p", "port"), ("n", "count"), ("peer_descr", "string"), ("actions", "set[enum]"),
    ("email_dest", "set[string]"), ("suppress_for", "interval"), ("remote_location.country_code", "string"),
    ("remote_location.region", "string"), ("remote_location.city", "string"),
    ("remote_location.latitude", "double"), ("remote_location.longitude", "double"),
]


def alert_detail(detector: Column) -> Column:
    """The ``seen ...`` part of a message, by detector family."""
    n_real = F.format_string("%f", F.col("n").cast("double"))
    return (F.when(detector.startswith("conn_count"), F.concat(n_real, F.lit(" connections")))
            .when(detector.startswith("packet_count"), F.concat(n_real, F.lit(" packets")))
            .when(detector.startswith("short_conn"), F.concat(n_real, F.lit(" short connections")))
            .when(detector.startswith("equal_sized"),
                  F.format_string("%d[+-%d] equal-sized responses of TCP size %d", "n", "epsilon", "size"))
            .when(detector.startswith("similar_sized"),
                  F.format_string("%d similar-sized responses of %d different TCP sizes around %d",
                                  "n", "n_sizes", "size")))


def to_notices(alerts: DataFrame, service: str | Column = config.SERVICE_NAME) -> DataFrame:
    """One notice per alert. ``alerts`` has ``detector`` and the alert columns."""
    cols = set(alerts.columns)
    for c in ("size", "n_sizes", "epsilon"):
        if c not in cols:
            alerts = alerts.withColumn(c, F.lit(None).cast("long"))
    svc = F.lit(service) if isinstance(service, str) else service
    msg = F.concat(F.col("host"), F.lit(" appears to be brute-forcing/brute-forced "), svc, F.lit(" (seen "),
                   alert_detail(F.col("detector")), F.lit(")."))
    return alerts.select(F.col("window_end").alias("ts"),
                         F.concat(F.col("detector"), F.lit("::Brute_Forcing")).alias("note"),
                         msg.alias("msg"), F.col("host").alias("src"),
                         F.lit(config.NOTICE_ACTION).alias("actions"),
                         F.lit(config.NOTICE_SUPPRESS_FOR).alias("suppress_for"))


def _log_value(c: Column) -> Column:
    """A value as the log writes it: backslashes doubled, tabs and line feeds as escapes, unset as ``-``."""
    for plain, escaped in (("\\", "\\\\"), ("\t", "\\x09"), ("\n", "\\x0a")):
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return F.coalesce(c, F.lit("-"))


def notice_lines(notices: DataFrame) -> DataFrame:
    """Notices as tab-separated data lines of the notice log (unset fields are ``-``)."""
    ts = F.format_string("%.6f", F.unix_micros("ts") / F.lit(1e6))
    values = {"ts": ts, "note": F.col("note"), "msg": F.col("msg"), "src": F.col("src"),
              "actions": F.col("actions"), "email_dest": F.lit("(empty)"),
              "suppress_for": F.format_string("%.6f", F.col("suppress_for"))}
    cells = [_log_value(values.get(name, F.lit(None).cast("string"))) for name, _ in NOTICE_FIELDS]
    return notices.select(F.concat_ws("\t", *cells).alias("value"))


def _stamp() -> str:
    return time.strftime("%Y-%m-%d-%H-%M-%S", time.gmtime())


def _with_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Each output file becomes a complete, self-describing notice log.
    first = True
    for pdf in batches:
        if pdf.empty:
            continue
        if first:
            header = ["#separator \\x09", "#set_separator\t,", "#empty_field\t(empty)", "#unset_field\t-",
                      "#path\tnotice", f"#open\t{_stamp()}",
                      "#fields\t" + "\t".join(n for n, _ in NOTICE_FIELDS),
                      "#types\t" + "\t".join(t for _, t in NOTICE_FIELDS)]
            yield pd.DataFrame({"value": header})
            first = False
        yield pdf
    if not first:
        yield pd.DataFrame({"value": [f"#close\t{_stamp()}"]})


def write_notice_log(notices: DataFrame, path: str, mode: str = "append") -> None:
    """Append notices to a folder of tab-separated notice logs, one complete log per file."""
    lines = notice_lines(notices).mapInPandas(_with_headers, "value string")
    lines.write.mode(mode).text(path)


def write_notices(notices: DataFrame, path: str, mode: str = "append") -> None:
    """Append notices to a typed Parquet notice table."""
    notices.write.mode(mode).parquet(path)
