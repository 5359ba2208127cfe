"""Nearest neighbours by inner product, found with cross-polytope hashing.

A cheap random rotation (three rounds of sign flips and Hadamard
transforms) turns every unit vector; the signed axis nearest to it is its
cell. Eight rotations give eight tables. A query looks into the cells of
its nearest axes in every table, and what it finds there is ranked by the
true inner product.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is searched on its own. Equal vectors share their fate: only the
smallest ids of each are kept, as many as a result can show.

Cells depend on direction alone, so the vectors should have like norms.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_table, store

TABLES, PROBES = 8, 16
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation of rows, whose width is filled up to a power of two."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    out = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        out = out * signs
        half = 1
        while half < width:
            pair = out.reshape(len(out), -1, 2, half)
            out = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= math.sqrt(width)
    return out


def _sides(rotated: np.ndarray) -> np.ndarray:
    """How far each row points along every signed axis."""
    return np.concatenate([rotated, -rotated], axis=1)


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows for each query among those its probes reach: query ids, row ids and scores.

    If the probes reach no more than ``k`` rows, all are looked at, so fewer come back only where there are no more.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    reached = []
    for table in range(TABLES):
        cell = _sides(rotate(rows, table)).argmax(axis=1)
        sides = _sides(rotate(queries, table))
        probes = min(PROBES, sides.shape[1] - 1)
        by_cell = np.argsort(cell, kind="stable")
        edges = np.searchsorted(cell[by_cell], np.arange(sides.shape[1] + 1))
        members = [by_cell[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        reached.append((members, np.argpartition(-sides, probes, axis=1)[:, :probes]))
    found = []
    for q in range(len(queries)):
        near = np.zeros(len(ids), bool)
        for members, probes in reached:
            for cell in probes[q]:
                near[members[cell]] = True
        if near.sum() <= k:  # too few to choose from: look at the whole block
            near[:] = True
        near &= ids != query_ids[q]
        at = np.flatnonzero(near)
        rough = rows[at] @ queries[q]
        if len(at) > k:  # what is level with the last place stays until scores are exact
            last = np.partition(rough, -k)[-k]
            at = at[rough >= last - 1e-9 * max(1.0, abs(last))]
        scores = (rows[at] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[at][best], scores[best]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by inner product in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties
    go to the smaller id. A query never finds its own id. Null and zero
    vectors and those with null or non-finite components take no part, and
    only vectors of a query's length are compared with it.
    """
    def usable(rows: DataFrame) -> DataFrame:
        v = F.col("v")
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).withColumn("width", F.size(v))

    same = Window.partitionBy("v").orderBy("id")
    index = store(usable(vectors).distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
                  .drop("nth"), "vector_index")
    asked = store(usable(queries).distinct(), "vector_queries")
    row_blocks = math.ceil(index.count() / BLOCK_ROWS) or 1
    query_blocks = math.ceil(asked.count() / BLOCK_QUERIES) or 1

    def deal(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        def split(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values = table["v"].combine_chunks()
            return table["id"].to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)

        if not rows.num_rows or not queries.num_rows:
            columns = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        else:
            columns = search_block(*split(rows), *split(queries), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["width", "row_block", "query_block"]
    found = (deal(index, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(deal(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
