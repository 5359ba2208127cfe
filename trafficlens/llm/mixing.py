"""Mixing sources to target weights by entropy balancing.

Every source gets a target in words. Among all ways to meet it with zero to
two copies of each document, the rates that stay closest to one copy each
(in relative entropy) are an exponential tilt of the even rate, bounded at
two: ``rate = 2 / (1 + exp(-tilt * price))``. ``tilt`` is the dual variable
of the source's word constraint; Newton's method finds it. ``price`` grows
slowly with a document's size, as leaving out a long text costs more than
leaving out a short one but less than its number of words says.

Rates depend on source and size only, so each Newton step is a sum over the
histogram of sizes, made by Spark, not over documents. Rates are rounded to
whole copies cell by cell, the largest documents first, each cell making up
for the words that the ones before it left over.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import passing_tables, read_table, store
from trafficlens.llm.texts import with_word_counts

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
PRICE_POWER = 0.25
BUCKETS = 1024
STEPS, CLOSE_ENOUGH, FAR = 40, 1e-6, 64.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Targets for sources (``source``, ``source_size``): ``share`` of all words, dealt by weight.

    Sources in order of code points, null last, take the weights in turn. No
    target exceeds ``MOST_COPIES`` times its source's size; what is left over
    goes to the others by weight. That is one water level for all: sources
    that reach their bound below it are full, the rest get level times weight.
    The windows run over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("weight", F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights)))])
    listed = listed.withColumn("bound", MOST_COPIES * F.col("source_size"))
    every, before = Window.partitionBy(), Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    total = share * F.sum("source_size").over(every)
    level = (listed.withColumn("full_at", F.col("bound") / F.col("weight"))
             .withColumn("total", total)
             .withColumn("bound_before", F.coalesce(F.sum("bound").over(before), zero))
             .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), zero))
             .withColumn("full", F.col("bound_before") + F.col("full_at") * F.col("weight_left") <= F.col("total")))
    spare = F.col("total") - F.sum(F.when(F.col("full"), F.col("bound")).otherwise(zero)).over(every)
    open_weight = F.sum(F.when(F.col("full"), zero).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("bound")).otherwise(spare * F.col("weight") / open_weight)
    return level.select("source", "source_size", target.cast("double").alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-tilt * F.pow(size.cast("double"), F.lit(PRICE_POWER))))


def solve_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Newton's method on the dual of every source at once, to ``CLOSE_ENOUGH`` of each target.

    ``cells``: source, size and number of documents. A step that leaves the
    interval known to hold the solution halves that interval instead.
    """
    state = store(targets.select("source", "target", F.lit(0.0).alias("tilt"), F.lit(-FAR).alias("low"),
                                 F.lit(FAR).alias("high"), F.lit(1.0).alias("miss")), "mix_tilts")
    for _ in range(STEPS):
        words, rate = F.col("n") * F.col("size"), _rate(F.col("tilt"), F.col("size"))
        slope = rate * (1 - rate / MOST_COPIES) * F.pow(F.col("size").cast("double"), F.lit(PRICE_POWER))
        t, c = state.alias("t"), cells.alias("c")
        sums = (c.join(t, F.col("c.source").eqNullSafe(F.col("t.source"))).groupBy("t.source")
                .agg(*[F.first(k).alias(k) for k in ("target", "tilt", "low", "high")],
                     F.sum(words * rate).alias("got"), F.sum(words * slope).alias("slope")))
        over = F.col("got") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - over / F.greatest(F.col("slope"), F.lit(1e-12))
        tilt = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        miss = F.abs(over) / F.greatest(F.col("target"), F.lit(1.0))
        state = store(sums.select("source", "target", F.when(miss > CLOSE_ENOUGH, tilt).otherwise(F.col("tilt"))
                                  .alias("tilt"), low.alias("low"), high.alias("high"), miss.alias("miss")), "mix_tilts")
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= CLOSE_ENOUGH:
            break
    return state.select("source", "tilt")


def _round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole numbers of copies for one source's cells; its rows are bounded by the number of different sizes."""
    cells = cells.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate in zip(cells["size"].tolist(), cells["n"].tolist(), cells["rate"].tolist(), strict=True):
        wanted = n * rate * size + owed
        copies.append(min(max(round(wanted / size), 0), MOST_COPIES * n) if size else n)
        owed = wanted - copies[-1] * size
    copies = np.array(copies, dtype=np.int64)
    return cells.assign(each=copies // cells["n"], more=copies % cells["n"])[["source", "size", "each", "more"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How many copies of each document the mix takes; one row for each input row.

    Returns the id, ``size`` (words; null text: 0), ``source_size``,
    ``target``, ``copies`` (0 to 2) and ``taken`` (words). Null is a source
    of its own. Texts without words take no part in the balance and stay
    once. Reruns agree: within a cell of equal source and size, hashes of
    ids decide who gets the larger number of copies.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).alias("text"))
    sized = store(with_word_counts(rows, "text").withColumn(
        "bucket", F.pmod(F.xxhash64("id", F.lit(11)), F.lit(BUCKETS)).cast("int")), "mix_sizes")
    buckets = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("in_bucket"))
    cells = store(buckets.groupBy("source", "size").agg(F.sum("in_bucket").alias("n")), "mix_cells")
    targets = store(source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")),
                                   weights, share), "mix_targets")
    with passing_tables(docs.sparkSession):
        tilts = store(solve_tilts(cells, targets), "mix_tilts", keep=True)
    t, c, s = tilts.alias("t"), cells.alias("c"), targets.alias("s")
    full = F.col("s.target") >= MOST_COPIES * F.col("s.source_size")
    rates = (c.join(t, F.col("c.source").eqNullSafe(F.col("t.source")))
             .join(s, F.col("c.source").eqNullSafe(F.col("s.source")))
             .select("c.source", "size", "n", F.when(full, F.lit(float(MOST_COPIES)))
                     .otherwise(_rate(F.col("tilt"), F.col("size"))).alias("rate")))
    plan = rates.groupBy("source").applyInPandas(_round_cells, "source string, size long, each long, more long")

    # A cell may hold a third of all documents, so its places are numbered within buckets.
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("offset", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0))).alias("o")
    p, r = plan.alias("p"), sized.alias("r")
    same_cell = F.col("o.source").eqNullSafe(F.col("p.source")) & (F.col("o.size") == F.col("p.size"))
    dealt = (offsets.join(p, same_cell).join(s, F.col("o.source").eqNullSafe(F.col("s.source")))
             .select("o.source", "o.size", "bucket", "offset", "each", "more", "source_size", "target").alias("d"))
    same_bucket = (F.col("r.source").eqNullSafe(F.col("d.source")) & (F.col("r.size") == F.col("d.size"))
                   & (F.col("r.bucket") == F.col("d.bucket")))
    within = Window.partitionBy("r.source", "r.size", "r.bucket").orderBy(F.xxhash64("id"), "id")
    place = F.col("offset") + F.row_number().over(within)
    copies = F.col("each") + (place <= F.col("more")).cast("long")
    mixed = r.join(dealt, same_bucket).select("id", "r.size", "source_size", "target", copies.alias("copies"))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def run_mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and words that the mix takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))
