"""How far the word use of each source lies from that of the others, language by language.

Terms are counted with Arrow's own functions inside the tasks that read the
texts: lower-case, split, dictionary, grouped count. The partial counts are
merged by term. Shards of terms then become matrices of sources by terms,
and each gives its part of every divergence.

A term's rate in a source, in parts of a thousand million, is
``1 + floor(10**9 * (count + 1) / (all counts + kept terms))``. The
divergence of rate ``p`` from ``q`` is ``floor((p - q)**2 / q)``, added up
over terms. All of it is whole-number arithmetic, exact up to 10**14 words
for a language, so results don't depend on the order of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import read_table, store
from trafficlens.llm.texts import byte_chunks

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # every ASCII character but letters
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
TEXT_BYTES = 16 << 20  # texts that a task splits at a time
MERGED_ROWS = 1 << 19  # partial counts that it holds
SHARD_TERMS, MATRIX_CELLS = 1 << 16, 1 << 22

KEYS = ["lang", "source", "term"]


def _merge(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _count(texts: pa.Table) -> pa.Table:
    """``n`` (occurrences) and ``docs`` of every term by language and source, and a row without a term for each source."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts["text"].combine_chunks()), BETWEEN_TERMS)
    terms = pc.list_flatten(words).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(words), "code": terms.indices}).group_by(
        ["row", "code"]).aggregate([([], "count_all")])
    term = terms.dictionary.take(found["code"])
    counts = pa.table({"lang": texts["lang"].take(found["row"]), "source": texts["source"].take(found["row"]),
                       "term": term, "n": found["count_all"], "docs": np.ones(len(term), np.int64)})
    none = np.zeros(len(texts), np.int64)
    sources = pa.table({"lang": texts["lang"], "source": texts["source"],
                        "term": pa.nulls(len(texts), term.type), "n": none, "docs": none})
    return _merge([counts.filter(pc.not_equal(term, "")), sources])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        for lo, hi, _, _ in byte_chunks(batch["text"], TEXT_BYTES):
            held.append(_count(pa.table(batch.slice(lo, hi - lo))))
            if sum(map(len, held)) > MERGED_ROWS:
                held = [_merge(held)]
                if len(held[0]) > MERGED_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merge(held).to_batches()


def count_terms(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                least_docs: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts by source of every term that ``least_docs`` documents of its language hold: ``lang``, ``term``, ``by``.

    ``by`` lists ``source`` and ``n``. Each language also has a row without a
    term, which lists all its sources. Null texts, languages and sources
    count as empty ones.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    partial = texts.mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both steps: first copies of a source's count are added up, then a term's sources are listed.
    counts = partial.repartition("lang", "term").groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    merged = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"),
                                                F.collect_list(F.struct("source", "n")).alias("by"))
    return merged.where(F.col("term").isNull() | (F.col("docs") >= least_docs)).select("lang", "term", "by")


def rates(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / (total + terms))``, in two steps so that nothing overflows."""
    whole, rest = np.divmod((counts + 1) * 31_250, total + terms)
    return 1 + whole * 32_000 + rest * 32_000 // (total + terms)


def _diverge(terms: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """One shard's part of all divergences, from its terms and the language's sources with their totals."""
    found = []
    sources = sources.sort_by("source")
    names, totals = sources["source"], sources["total"].to_numpy()
    kept = sources["kept"][0].as_py() if len(sources) else 0
    lang = sources["lang"][0].as_py() if len(sources) else ""

    def add(source: pa.Scalar, part: str, items: pa.ChunkedArray, values: np.ndarray) -> None:
        rows = pa.table({"item": items.cast(pa.string()), "value": values})
        if part == "term":
            rows = rows.sort_by([("value", "descending"), ("item", "ascending")])[:top]
        same = [pa.array([v] * len(rows), pa.string()) for v in (lang, source.as_py(), part)]
        found.append(pa.table([*same, rows["item"], rows["value"]], ["lang", "source", "part", "item", "value"]))

    step = max(1, MATRIX_CELLS // max(1, len(sources)))
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    for lo in range(0, len(terms), step):
        some = terms[lo:lo + step]
        by = some["by"].combine_chunks()
        each = pc.list_flatten(by)
        counts = np.zeros((len(sources), len(some)), np.int64)
        row = pc.index_in(each.field("source"), names.combine_chunks()).to_numpy()
        counts[row, pc.list_parent_indices(by).to_numpy()] = each.field("n").to_numpy()
        own = rates(counts, totals[:, None], kept)
        whole = rates(counts.sum(axis=0), totals.sum(), kept)
        for i, name in enumerate(names):
            pairs[i] += ((own[i] - own) ** 2 // own).sum(axis=1)
            more = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
            add(name, "term", some["term"].take(more), (own[i, more] - whole[more]) ** 2 // whole[more])
    for i, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != i)
        add(name, "pair", names.take(others), pairs[i, others])
    return pa.concat_tables(found) if found else pa.table(
        {c: pa.array([], pa.string()) for c in ("lang", "source", "part", "item")} | {"value": pa.array([], pa.int64())})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from every other one of its language, and the terms that mark it.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, largest value first, ties by item). In part ``pair`` the item is
    the other source; a language without kept terms has zeros there. In part
    ``term`` it is a term that the source uses more than its language as a
    whole does; the first ``top`` are listed. An empty table gives no rows. A
    language's sources must be few enough for a table of their pairs.
    """
    vocabulary = store(count_terms(docs, lang_col, source_col, text_col, least_docs), "source_terms")
    listed = vocabulary.select("lang", "term", F.explode("by").alias("s"))
    totals = listed.groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    kept = vocabulary.groupBy("lang").agg(F.count("term").alias("kept"))
    totals = store(totals.join(kept, "lang"), "source_totals")

    terms = vocabulary.where(F.col("term").isNotNull())
    shards = math.ceil(terms.count() / SHARD_TERMS) or 1
    sharded = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
    everywhere = totals.where("kept > 0").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    parts = (sharded.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard"))
             .applyInArrow(lambda t, s: _diverge(t, s, top), "lang string, source string, part string, item string, value long"))
    others = totals.groupBy("lang").agg(F.collect_list("source").alias("items"))
    pairs = (totals.join(others, "lang").select("lang", "source", F.lit("pair").alias("part"), F.explode("items").alias("item"),
                                                F.lit(0).cast("long").alias("value")).where("source != item"))
    values = parts.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def run_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
