"""Prepares a training corpus from the documents table, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame. ``run`` writes every result as
Parquet and reads it again for the next stage, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import mixing, near_duplicates, quality, secret_scan, tokens
from trafficlens.llm.tables import passing_tables, read_table, store
from trafficlens.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality.drop_rejected(docs, *quality.learn_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows that repeat an id are one document and share its fate. A row without an id stays.
    """
    found = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars`` follows the text where it changed."""
    # All other columns travel as one, so their names clash with none of the scan's.
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    found = secret_scan.scan_versions(docs.select("text", rest.alias("rest")), run_dir(spark, "secret_ledger"))
    leaky = F.size("spans") > 0
    clean = found.select("rest", leaky.alias("leaky"),
                         F.when(leaky, secret_scan.redact(F.col("text"))).otherwise(F.col("text")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("leaky"), F.length("text")).otherwise(F.col("rest.n_chars")).cast(docs.schema["n_chars"].dataType)
    return clean.select(*[new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    Rows that repeat an id all get the largest number of copies given to one of them. A row without an id stays once.
    """
    mixed = mixing.mix_sources(docs).where("copies != 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(mixed, "doc_id", "left")
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return rows.select(F.explode(F.array_repeat("row", times)).alias("row")).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode_texts(docs, tokens.read_vocabulary(spark))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus. Each stage's result stays in the shared folder; its working tables go."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = store(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}", keep=True)
    return docs
