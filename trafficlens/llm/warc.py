"""Web archive files, and an audit that finds where two replicas of them differ.

Every record is hashed with its place in its file. Offset ranges of a fixed
length are hashed over their records, 256 ranges over theirs, and so on
up to one root for each file. Two replicas whose roots agree are equal.
Where they don't, only the children of differing nodes are compared, down to
the records. The trees are small tables, so an audit needn't read archives
again whose trees are stored.

A record that changed in length moves all later ones of its file. Records
found at another place in the replica are matched by their hashes and not
reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import store

RECORD_END = "\r\n\r\n"
VERSION = "WARC/"
RANGE_BYTES = 1 << 16
FAN_OUT = 256
LEVELS = 4  # ranges of the top level span 2**40 bytes, more than any file
INDEX = "file int, offset long, length long, hash binary, page_id long"


def to_records(pages: DataFrame, files: int, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               date: Column | None = None) -> DataFrame:
    """A resource record for every page: ``file`` (0 to ``files - 1``), ``page_id`` and ``record``.

    ``date`` says when pages were fetched, in UTC; by default now. Null
    addresses and pages become empty ones. All records of a file lie in one
    partition, where ``write_warc`` needs them.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    when = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()) if date is None else date
    head = F.concat(F.lit(f"{VERSION}1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">\r\nWARC-Date: "),
                    F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "),
                    F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", ""),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit(RECORD_END))
    records = pages.select(F.pmod(F.xxhash64(id_col), F.lit(files)).cast("int").alias("file"),
                           F.col(id_col).cast("long").alias("page_id"), F.concat(head, body).alias("record"))
    return records.repartition("file")


def write_warc(records: DataFrame, path: str, *above: str) -> None:
    """Write records (``file``, ``page_id``, ``record``) as compressed archive files, one folder ``file=<n>`` for each.

    Columns named in ``above`` make folders above those, so several replicas
    can be written at once.
    """
    folders = [*above, "file"]
    (records.sortWithinPartitions(*folders, "page_id", "record").select(*folders, "record")
     .write.partitionBy(*folders).option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def split_records(lines: Iterator[bytes]) -> Iterator[tuple[int, int, bytes, int | None]]:
    """Offset, length, hash and page of every record in an archive file's lines.

    The length that a record states decides where it ends, so a page may hold
    any text. If no record follows there, as after damage, it goes on to the
    next line that begins one.
    """
    at = start = 0
    left, stated, page, heading, seen = 0, 0, None, False, None
    for line in lines:
        if left <= 0 and not heading and line.startswith(VERSION.encode()):
            if seen:
                yield start, at - start, seen.digest(), page
            start, stated, page, heading, seen = at, 0, None, True, hashlib.sha256()
        elif heading:
            if line.strip():
                name, _, value = line.partition(b":")
                if name.lower() == b"content-length" and value.strip().isdigit():
                    stated = int(value)
                elif found := re.search(rb"^warc-record-id: <urn:page:(-?\d+)>", line, re.IGNORECASE):
                    page = int(found[1])
            else:
                heading, left = False, stated + len(line)
        if seen:
            seen.update(line)
        if not heading:
            left -= len(line)
        at += len(line)
    if seen:
        yield start, at - start, seen.digest(), page


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: ``file``, ``offset``, ``length``, ``hash`` and ``page_id``. Archives are read once.

    Offsets count uncompressed bytes. A compressed file can't be split, so
    its lines come in order within one task, which holds one line at a time.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((file, line) for batch in batches for file, line in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for file, own in groupby(lines, key=lambda row: row[0]):
            found = list(split_records(line + b"\n" for _, line in own))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.int64()),
                                                          strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(found), pa.int32()), *columns],
                                                 ["file", "offset", "length", "hash", "page_id"])

    raw = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return store(raw.select(F.col("file").cast("int"), F.col("value").cast("binary")).mapInArrow(split, INDEX), "warc_index")


def _hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def build_tree(index: DataFrame) -> DataFrame:
    """Hash trees of archive files, from ``file``, ``offset`` and ``hash`` of their records.

    Returns ``file``, ``level``, ``node`` and ``hash``.

    Level 0 holds the records, whose nodes are their offsets. From level 1
    on, a node is a range of offsets and its hash covers the nodes below it
    in order. A range holds at most ``RANGE_BYTES`` records, a node above
    ``FAN_OUT`` children.
    """
    level = index.select("file", F.lit(0).alias("level"), F.col("offset").alias("node"), "hash")
    tree = level
    for n in range(1, LEVELS + 1):
        child = F.struct("node", F.hex("hash").alias("hash"))
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(child)),
                                          lambda c: F.concat_ws(":", c["node"], c["hash"])), ",")
        parent = F.floor(F.col("node") / (RANGE_BYTES if n == 1 else FAN_OUT)).cast("long")
        level = level.groupBy("file", parent.alias("parent")).agg(_hash(joined).alias("hash")).select(
            "file", F.lit(n).alias("level"), F.col("parent").alias("node"), "hash")
        tree = tree.union(level)
    return store(tree, "warc_tree")


def differing_places(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where two trees have different records: ``file`` and ``offset``.

    Roots are compared first; each next step looks only at the children of
    nodes that differ. Files that one side lacks differ throughout.
    """
    suspects = None
    for n in range(LEVELS, -1, -1):
        a, b = (t.where(F.col("level") == n).select("file", "node", F.col("hash").alias(h))
                for t, h in ((left, "a"), (right, "b")))
        if suspects is not None:
            parent = F.floor(F.col("node") / (RANGE_BYTES if n == 0 else FAN_OUT)).cast("long")
            a, b = (t.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent")
                    for t in (a, b))
        differ = a.join(b, ["file", "node"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        suspects = store(differ.select("file", F.col("node").alias("parent")), "warc_suspects")
    return suspects.withColumnRenamed("parent", "offset")


def _unmatched(a: DataFrame, b: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Both sides without the records that the other one has too; equal ones are matched one to one."""
    nth = F.row_number().over(Window.partitionBy("file", *key).orderBy("offset"))
    a, b = (t.withColumn("nth", nth) for t in (a, b))
    same = ["file", *key, "nth"]
    return a.join(b, same, "left_anti").drop("nth"), b.join(a, same, "left_anti").drop("nth")


def audit_replicas(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Compare two folders of archive files; a row for every record that differs, with the page it held.

    Returns ``file``, ``offset``, ``length``, ``page_id`` and ``state``:
    ``changed`` or ``missing`` in the replica, with the place in the
    original, or ``extra`` there. A record that only moved is no difference.
    Equal replicas give no rows.
    """
    kept, copied = index_warc(spark, original), index_warc(spark, replica)
    places = differing_places(build_tree(kept), build_tree(copied))
    lost, found = _unmatched(*(t.join(places, ["file", "offset"], "left_semi") for t in (kept, copied)), "hash")
    lost, found = store(lost, "warc_lost"), store(found, "warc_found")
    missing, extra = _unmatched(lost, found, "page_id")
    gone = missing.select("file", "offset", F.lit(True).alias("gone"))
    state = F.when(F.col("gone"), "missing").otherwise("changed")
    rows = lost.join(gone, ["file", "offset"], "left").withColumn("state", state)
    return rows.unionByName(extra.withColumn("state", F.lit("extra")), allowMissingColumns=True).select(
        "file", "offset", "length", "page_id", "state")
