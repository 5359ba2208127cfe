"""Rule-based quality filter: a table of thresholds on length, symbol, stop-word and line ratios.

The table becomes columns of one Spark projection; there are no shuffles and
no user functions, so the filter costs one scan of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import let, read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
POSITION_BITS = 31

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = """a an and are as at be by for from in is it of on or that the this to was with
aber als auch auf bei das dem den der des die ein eine er es für im ist mit nicht sie und von zu zum
au ce dans de des du elle en est et il la le les mais ne par pas pour que qui sur un une
al como con del el las los más no para pero por se su una y""".split()


class Threshold(NamedTuple):
    """A ratio must lie in [low, high] for texts of at least ``min_words`` words."""

    ratio: str
    low: float
    high: float
    min_words: int = 0


THRESHOLDS = (
    Threshold("chars_per_word", 2.0, 20.0, 20),
    Threshold("symbols_per_word", 0.0, 0.5),
    Threshold("stop_word_share", 0.02, 1.0, 50),
    Threshold("duplicate_line_share", 0.0, 0.5),
    Threshold("words_per_line", 1.5, float("inf"), 50),
)


def _repeated(sorted_keys: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Items of a sorted array that equal a neighbour by ``same``."""
    def has_twin(x: Column, i: Column) -> Column:
        before, after = F.get(sorted_keys, i - 1), F.get(sorted_keys, i + 1)
        return F.coalesce(same(x, before), F.lit(False)) | F.coalesce(same(x, after), F.lit(False))
    return F.filter(sorted_keys, has_twin)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text.

    Hashes of all runs, sorted, show which may be repeated; those are then
    compared as text, so the count is exact. Most texts have none and need no
    sort; with it, the work stays near linear in the length of the text.
    """
    none, whole = F.lit(0).cast("long"), F.lit(window).cast("long")

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(window)]))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(w, h)))

    def covered(w: Column, hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long"))))
        place = F.lit((1 << POSITION_BITS) - 1)
        maybe = let(keys, lambda k: _repeated(k, lambda a, b: F.shiftright(a, POSITION_BITS)
                                              == F.shiftright(b, POSITION_BITS)))
        runs = F.transform(maybe, lambda k: F.struct(
            F.array_join(F.slice(w, k.bitwiseAND(place).cast("int") + 1, window), " ").alias("text"),
            k.bitwiseAND(place).alias("at")))
        certain = let(F.sort_array(runs), lambda r: _repeated(r, lambda a, b: a["text"] == b["text"]))
        places = F.sort_array(F.transform(certain, lambda r: r["at"]))
        steps = let(places, lambda p: F.transform(p, lambda x, i: F.least(
            whole, F.coalesce(F.get(p, i + 1) - x, whole))))
        return F.aggregate(steps, none, lambda total, x: total + x)

    return F.when(F.size(words) > window, let(words, count)).otherwise(none)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  thresholds: Sequence[Threshold] = THRESHOLDS, min_words: int = 10,
                  max_repeated_percent: int = 20) -> DataFrame:
    """Counts, ratios and verdict for every whole text; one row for each input row.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with
    more than ``max_repeated_percent`` of their words in repeated runs.
    ``kept`` also asks every threshold. ``failed_rules`` names those not met.
    A null or empty text has no words, so it fails. Repeated rows and null
    ids are kept; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.select(F.col(id_col), text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"),
                      F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    def long(count: Column) -> Column:
        return count.cast("long")

    counts = cut.select(
        id_col, long(F.size("words")).alias("n_words"), long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        long(F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
              "stop_word_share": F.col("n_stop_words") / words, "duplicate_line_share": F.col("n_dup_lines") / lines,
              "words_per_line": F.col("n_words") / lines}
    failed = F.array_compact(F.array(*[
        F.when((F.col("n_words") >= t.min_words) & ~ratios[t.ratio].between(t.low, t.high), F.lit(t.ratio))
        for t in thresholds]))
    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return counts.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"),
                         failed.alias("failed_rules"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts for every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))
