"""Flow records built from the monitor's own packets, and their classification.

A flow meter's export is needed only for training. To score live traffic,
packets are added up into the same kind of records, and the saved
classifier scores those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.model import load_model, predict_flows, run_train_holdout_model
from trafficlens.session import run_dir
from trafficlens.sources.tables import read_packet_log

FLOW_KEY = ["uid", "orig_h", "orig_p", "resp_h", "dst_port", "proto"]


def _per_second(total: Column) -> Column:
    """A total over the flow's duration; as a flow meter has it, infinite for no duration, NaN if nothing was sent."""
    undefined = F.when(total == 0, F.lit(float("nan"))).otherwise(F.lit(float("inf")))
    return F.when(F.col("flow_duration") == 0, undefined).otherwise(total * F.lit(1e6) / F.col("flow_duration"))


def packets_to_flows(packets: DataFrame) -> DataFrame:
    """One record per connection: packets and payload bytes of each direction, duration in µs and rates.

    Every packet row counts. The sums are partial aggregates, so a
    connection of any length is one row per map task before the shuffle.
    """
    sent = F.col("is_orig")
    flows = packets.withColumnRenamed("resp_p", "dst_port").groupBy(*FLOW_KEY).agg(
        F.count_if(sent).alias("fwd_pkts"), F.count_if(~sent).alias("bwd_pkts"),
        F.coalesce(F.sum(F.when(sent, F.col("payload_len"))), F.lit(0)).alias("fwd_bytes"),
        F.coalesce(F.sum(F.when(~sent, F.col("payload_len"))), F.lit(0)).alias("bwd_bytes"),
        (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("flow_duration"))
    return flows.withColumns({"flow_bytes_per_s": _per_second(F.col("fwd_bytes") + F.col("bwd_bytes")),
                              "flow_pkts_per_s": _per_second(F.col("fwd_pkts") + F.col("bwd_pkts"))})


def run_packets_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records of all logged packets, for use without an external flow meter."""
    return packets_to_flows(read_packet_log(spark, data_dir))


def run_classify_traffic(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every logged connection with the brute-force classifier.

    Writes the flow records to ``<out_dir>/flows`` and the predictions to
    ``<out_dir>/predictions``. Without ``model_dir``, the classifier is first
    trained on the flow meter's labelled records.
    """
    out = out_dir or run_dir(spark, "classify_traffic")
    if model_dir is None:
        model_dir = f"{out}/model"
        run_train_holdout_model(spark, data_dir, model_dir)
    packets_to_flows(read_packet_log(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/flows")
    predictions = predict_flows(load_model(model_dir), spark.read.parquet(f"{out}/flows"), keep=FLOW_KEY)
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


# Reference SQL (DuckDB) of the flow records.
PACKETS_TO_FLOWS_SQL = """
WITH f AS (SELECT uid, orig_h, orig_p, resp_h, resp_p AS dst_port, proto,
                  count(*) FILTER (WHERE is_orig) AS fwd_pkts, count(*) FILTER (WHERE NOT is_orig) AS bwd_pkts,
                  CAST(coalesce(sum(payload_len) FILTER (WHERE is_orig), 0) AS BIGINT) AS fwd_bytes,
                  CAST(coalesce(sum(payload_len) FILTER (WHERE NOT is_orig), 0) AS BIGINT) AS bwd_bytes,
                  epoch_us(max(ts)) - epoch_us(min(ts)) AS flow_duration
           FROM packet_log GROUP BY ALL)
SELECT *, CASE WHEN flow_duration > 0 THEN (fwd_bytes + bwd_bytes) * 1e6 / flow_duration
               WHEN fwd_bytes + bwd_bytes > 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END AS flow_bytes_per_s,
       CASE WHEN flow_duration > 0 THEN (fwd_pkts + bwd_pkts) * 1e6 / flow_duration ELSE 'inf'::DOUBLE END AS flow_pkts_per_s
FROM f
"""
