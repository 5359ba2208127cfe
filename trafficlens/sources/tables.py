"""Declared schemas of the traffic tables and readers that enforce them.

Readers select columns by name, so extra columns in the input are ignored,
and fail clearly when a declared column is missing. Parquet column
selection and filters are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONN_LOG = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("orig_h", T.StringType()),
    T.StructField("orig_p", T.IntegerType()),
    T.StructField("resp_h", T.StringType()),
    T.StructField("resp_p", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("orig_pkts", T.LongType()),
    T.StructField("resp_pkts", T.LongType()),
    T.StructField("orig_bytes", T.LongType()),
    T.StructField("resp_bytes", T.LongType()),
    T.StructField("conn_state", T.StringType()),
])

PACKET_LOG = T.StructType([
    T.StructField("pkt_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("orig_h", T.StringType()),
    T.StructField("orig_p", T.IntegerType()),
    T.StructField("resp_h", T.StringType()),
    T.StructField("resp_p", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("is_orig", T.BooleanType()),
    T.StructField("flags", T.StringType()),
    T.StructField("payload_len", T.LongType()),
])

CAPTURE_FRAMES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("frame_len", T.IntegerType()),
    T.StructField("payload_len", T.LongType()),
    T.StructField("tcp_flags", T.IntegerType()),
    T.StructField("checksum", T.IntegerType()),
])

CAPTURE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("content", T.StringType()),
])

FLOW_RECORDS = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("capture_day", T.StringType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("fwd_pkts", T.LongType()),
    T.StructField("bwd_pkts", T.LongType()),
    T.StructField("fwd_bytes", T.LongType()),
    T.StructField("bwd_bytes", T.LongType()),
    T.StructField("flow_duration", T.LongType()),
    T.StructField("flow_bytes_per_s", T.DoubleType()),
    T.StructField("flow_pkts_per_s", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

MONITOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WATCHED_SERVICES = T.StructType([
    T.StructField("service_id", T.IntegerType()),
    T.StructField("service", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("full_packet_len", T.LongType()),
])

HOST_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("epoch_start", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("role", T.StringType()),
])

SCHEMAS = {
    "conn_log": CONN_LOG,
    "packet_log": PACKET_LOG,
    "burst_packets": PACKET_LOG,
    "host_labels": HOST_LABELS,
    "capture_frames": CAPTURE_FRAMES,
    "capture_files": CAPTURE_FILES,
    "flow_records": FLOW_RECORDS,
    "monitor_lines": MONITOR_LINES,
    "watched_services": WATCHED_SERVICES,
}


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Raises ``ValueError`` naming the missing columns when the input lacks any.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or an empty one if its folder isn't there yet. Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the traffic tables stored as ``<root>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name], name)


def read_conn_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "conn_log")


def read_packet_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "packet_log")


def read_burst_packets(spark: SparkSession, root: str) -> DataFrame:
    """Packets of the second sensor, which records dense bursts only; none of them is in the packet log."""
    return read_table(spark, root, "burst_packets")


def read_all_packets(spark: SparkSession, root: str) -> DataFrame:
    """The packets of both sensors."""
    return read_packet_log(spark, root).unionByName(read_burst_packets(spark, root))


def read_host_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_labels")


def read_capture_frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_frames")


def read_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw capture files as delivered: ``content`` holds all bytes as pairs of hexadecimal digits."""
    return read_table(spark, root, "capture_files")


def read_flow_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_records")


def read_monitor_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monitor_lines")


def read_watched_services(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watched_services")


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file stream can watch a single file.

    A streaming file source needs a folder or a glob; wrapping the last
    character in a class keeps the match exact for either.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
