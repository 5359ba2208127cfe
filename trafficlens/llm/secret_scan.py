"""Incremental secret scan over all versions of documents, with a ledger of what was scanned.

Each text is known by its digest, so a text that stands under many paths or
comes back in a later version is one blob. The ledger holds, for every blob,
the rules already applied (name and version) and what they found. A run
scans only pairs of blob and rule that the ledger lacks, and joins the
findings back to every path. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import let, read_table
from trafficlens.session import run_dir
from trafficlens.sources.tables import read_if_there


class Rule(NamedTuple):
    """A pattern and the least length of its value (a group, or 0 for the whole match).

    Raise ``version`` when the pattern changes: the rule then runs over all
    blobs again. ``base`` rules come first in lists of spans.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1
    base: bool = True


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    # Header of a private key file, and tokens whose issuers give them a fixed prefix.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----", 0, 1, base=False),
    Rule("prefixed_token", r"\b(?:gh[opsur]_[A-Za-z0-9]+|xox[abprs]-[A-Za-z0-9-]+)", 0, 20, base=False),
)
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start:int,place:int,kind:string,end:int,version:int>>"


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _names(rules: Sequence[Rule]) -> list[str]:
    return [f"{r.kind}@{r.version}" for r in rules]


def _scan(text: Column, rule: Rule, place: int) -> Column:
    """An entry for every match: lengths of the text before it and of itself, and whether it counts.

    Splitting at a pattern gives the stretches between its matches, so both
    lists together say where each match lies.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(F.split(text, rule.pattern).alias("before"), matches.alias("match"), values.alias("value"))
    return F.transform(F.slice(found, F.lit(1), F.size(matches)), lambda m, i: F.struct(
        F.lit(place).alias("place"), i.alias("nth"), F.length(m["before"]).alias("before"),
        F.length(m["match"]).alias("length"), (F.length(m["value"]) >= rule.least).alias("counts")))


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for distinct blobs (``blob``, ``text``, ``seen``: names of rules to leave out)."""
    none = F.array().cast("array<struct<place:int,nth:int,before:int,length:int,counts:boolean>>")
    names = _names(rules)
    due = [~F.array_contains("seen", name) for name in names]
    # Most texts hold no secret: a quick test spares them the lists.
    hits = [F.when(d & F.col("text").rlike(r.pattern), _scan(F.col("text"), r, i)).otherwise(none)
            for i, (r, d) in enumerate(zip(rules, due, strict=True))]
    applied = F.array_compact(F.array(*[F.when(d, F.lit(n)) for n, d in zip(names, due, strict=True)]))
    each = blobs.select("blob", applied.alias("rules"), F.explode_outer(F.concat(*hits)).alias("hit"))
    before = ("sum(hit.before + hit.length) over (partition by blob, hit.place order by hit.nth "
              "rows between unbounded preceding and current row)")
    rule = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])[
        F.col("hit.place")]
    ends = each.withColumn("end", F.expr(before).cast("int"))
    span = F.struct((F.col("end") - F.col("hit.length")).alias("start"), F.col("hit.place").alias("place"),
                    rule["kind"].alias("kind"), F.col("end").alias("end"), rule["version"].alias("version"))
    return ends.groupBy("blob").agg(F.first("rules").alias("rules"),
                                    F.sort_array(F.collect_list(F.when(F.col("hit.counts"), span))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``spans`` to every row of ``versions``: all secrets in its text, by position.

    ``ledger`` is a folder that later runs pass again. A run that fails
    before its end leaves the ledger as it was. Positions count code points,
    the end excluded. A null text counts as empty. Rows may repeat; they
    share a blob. No column but the text is looked at.
    """
    spark = versions.sparkSession
    known = read_if_there(spark, ledger, LEDGER_SCHEMA)
    seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = F.array(*map(F.lit, _names(rules)))
    # Copies of a blob are dropped before rows move, so a text with very many copies is no burden to one task.
    blobs = versions.select(blob_of(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    unseen = (blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
              .where(F.size(F.array_except(names, "seen")) > 0))
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    current = _names(rules)
    found = (read_if_there(spark, ledger, LEDGER_SCHEMA).where(F.size("spans") > 0).groupBy("blob")
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
             .select(F.col("blob").alias("_blob"), F.filter("spans", lambda s: F.concat_ws("@", s["kind"], s["version"]).isin(current)).alias("_spans")))
    rows = versions.withColumn("_blob", blob_of(F.col(text_col))).join(found, "_blob", "left").drop("_blob")
    return rows.withColumn("spans", F.coalesce("_spans", F.array().cast(found.schema["_spans"].dataType))).drop("_spans")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, rules: Sequence[Rule] = RULES, mark: str = "[SECRET]") -> Column:
    """The text with a mark in place of every secret that the rules find; null stays null."""
    def without(rest: Column, rule: Rule) -> Column:
        matches = F.regexp_extract_all(rest, F.lit(rule.pattern), F.lit(0))
        values = F.regexp_extract_all(rest, F.lit(rule.pattern), F.lit(rule.group))
        kept = F.zip_with(matches, values, lambda m, v: F.when(F.length(v) >= rule.least, F.lit(mark)).otherwise(m))
        parts = F.zip_with(F.split(rest, rule.pattern), kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.when(rest.rlike(rule.pattern), F.array_join(parts, "")).otherwise(rest)

    for rule in rules:
        text = let(text, lambda rest: without(rest, rule))
    return text


def run_scan_documents(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by base rule, a digest of the base spans, and all spans.

    Without a ledger folder the run begins a new one in the shared folder.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, ledger or run_dir(spark, "secret_ledger")).drop("text")
    base = [r.kind for r in RULES if r.base]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(spans_text(of_base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
