"""Reading corpus tables, writing intermediate ones, and drawing bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times, also inside other lambdas."""
    return F.transform(F.array(value), use)[0]


# Folders written inside each open ``passing_tables`` block, outermost first.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove every table that ``store`` writes in this block once the block ends, also if it fails.

    A result that is read later must be stored with ``keep``. Where blocks
    are nested, it then lasts as long as the block around this one.
    """
    folders: list[str] = []
    outer = _written.set((*_written.get(), folders))
    try:
        yield
    finally:
        _written.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, job: str, keep: bool = False) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage.

    A lost executor then costs a reread, not a recomputation. The folder is
    new for every call and stays, unless ``passing_tables`` removes it.
    """
    path = run_dir(df.sparkSession, job)
    blocks = _written.get()[:-1] if keep else _written.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: str, divisor: int) -> Column:
    """A stable way to put rows into ``divisor`` groups: the checksum of the id's decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """Ids and labels of about ``per_label`` rows of every label, the same ones in every run.

    A first pass counts labels; the second keeps a share of the rows by the
    hash of their id, twice what is needed, and then the lowest hashes. So
    no label sends more than a few times ``per_label`` rows to one task.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    counts = rows.groupBy("label").count()
    spread = F.pmod(F.xxhash64(F.col("id"), F.lit(7)), F.lit(1 << 30))
    share = F.lit(2.0 * per_label + 100) / F.col("count") * (1 << 30)
    drawn = rows.withColumn("spread", spread).join(counts, "label").where(F.col("spread") <= share)
    order = Window.partitionBy("label").orderBy("spread", "id")
    return drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("id", "label")


def sample_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> tuple[pa.Array, list]:
    """Whole texts and labels of a bounded sample, in order of ids, for fitting on the driver.

    As the sample is bounded, its ids go to the documents, which stay where they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    drawn = texts.join(F.broadcast(sample), "id").toArrow().sort_by("id")
    return drawn["text"], drawn["label"].to_pylist()
