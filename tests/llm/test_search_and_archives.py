"""Nearest neighbours against brute force, and archives with damage made on purpose."""

import gzip
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm.neighbours import nearest_neighbours
from trafficlens.llm.warc import audit_replicas, index_warc, split_records, to_records, write_warc


def test_neighbours_reach_most_of_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(1200, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[100:160] = rows[7]  # copies
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(2001, None), (2002, [0.0] * 32), (2003, [float("nan")] * 32), (2004, [None] * 32), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    assert found.vec_id.max() < 2000
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = (rows * rows[query]).sum(axis=1)
        scores[query] = -9
        best = np.lexsort((np.arange(len(rows)), -scores))[:20]
        hits += len(set(best) & set(group.vec_id))
        if 100 <= query < 160:
            assert group.sort_values("rank").vec_id.tolist() == best.tolist()
    assert hits >= 0.9 * 20 * found.query_id.nunique()


@pytest.mark.parametrize("count", [0, 1, 5, 15, 21, 25])
def test_small_tables_are_searched_whole(spark, count):
    rows = np.random.default_rng(count).normal(size=(count, 16))
    if count > 4:
        rows[3] = rows[1]
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors).toPandas()
    assert len(found) == count * min(20, max(count - 1, 0))
    for query, group in found.groupby("query_id"):
        best = sorted((-(rows[i] * rows[query]).sum(), i) for i in range(count) if i != query)
        if count <= 21:
            assert group.sort_values("rank").vec_id.tolist() == [i for _, i in best[:20]]


PAGES = ([(i, f"http://site/{i}", f"<p>é page {i}</p>\r\n\r\n" * (i % 7)) for i in range(300)] + [(300, None, None)]
         # A page that looks like a record itself.
         + [(301, "http://site/301", "x\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n")])


def test_index_points_at_records(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_warc(to_records(pages, files=3), str(tmp_path / "one"))
    files = {int(p.parent.name[5:]): gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "one").glob("*/*.gz")}
    index = index_warc(spark, str(tmp_path / "one")).collect()
    assert sorted(r.page_id for r in index) == [page for page, *_ in PAGES]
    html = {page: (text or "").encode() for page, _, text in PAGES}
    for r in index:
        record = files[r.file][r.offset:r.offset + r.length]
        head, _, body = record.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.0\r\n") and b"\r\nWARC-Date: 20" in head and body == html[r.page_id] + b"\r\n\r\n"
    assert sum(r.length for r in index) == sum(map(len, files.values()))


def test_audit_finds_damaged_records(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    records = to_records(pages, files=3, date=F.lit("2026-01-01").cast("timestamp"))
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    write_warc(records, one)
    # Damaged on purpose: one byte changed, one byte more, fewer bytes, a record lost and one added.
    text = F.col("record")
    damaged = (F.when(F.col("page_id") == 5, F.overlay(text, F.lit("#"), F.lit(30))).when(F.col("page_id") == 77, F.concat(text, F.lit("!")))
               .when(F.col("page_id") == 90, F.concat(text, F.lit("\r\nmore"))).otherwise(text))
    other = to_records(spark.createDataFrame([(900, "u", "new")], pages.schema), files=3)
    write_warc(records.where("page_id != 298").withColumn("record", damaged).union(other).repartition("file"), two)
    assert audit_replicas(spark, one, one).count() == 0
    got = {r.page_id: r.state for r in audit_replicas(spark, one, two).collect()}
    assert got == {5: "changed", 77: "changed", 90: "changed", 298: "missing", 900: "extra"}


def test_split_of_lines_without_records():
    assert list(split_records(iter([]))) == list(split_records(iter([b"text\n", b"\r\n"]))) == []
