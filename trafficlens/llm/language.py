"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams (one to three
bytes) that both have; how often they occur doesn't count. A few landmark
texts span the kernel's space (Nystrom's method), and kernel ridge
regression learns one language against the rest in it. As the kernel is a
product of presence vectors, landmarks and regression fold into one matrix
of n-gram weights by language, and a batch of texts is scored by one
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import labelled_sample, read_table, remainder, sample_texts
from trafficlens.llm.texts import byte_chunks

GRAMS = 1 << 15
ORDERS = (1, 2, 3)
ROWS_AT_ONCE = 64
LANDMARKS_PER_LANGUAGE = 32
ROWS_PER_LANGUAGE = 300
RIDGE = 1e-2
# Letters in lower case, bytes of other scripts as they are, all else a blank.
LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # a row for each n-gram, a column for each language


def presence(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Rows of ones and zeros for the n-grams that occur in each text, each row scaled to length one."""
    for lo, hi, data, offsets in byte_chunks(texts):
        letters = np.concatenate([LETTERS[data], np.full(max(ORDERS), 32, np.uint32)])
        for start in range(0, hi - lo, ROWS_AT_ONCE):
            stop = min(start + ROWS_AT_ONCE, hi - lo)
            found = np.zeros((stop - start, GRAMS), np.float32)
            for row in range(start, stop):
                text = letters[offsets[row]:offsets[row + 1]]
                code = np.zeros(len(text), np.uint32)
                for order in range(1, max(ORDERS) + 1):
                    code = code[:len(text) - order + 1] * np.uint32(0x01000193) ^ text[order - 1:]
                    if order in ORDERS:
                        mixed = (code + np.uint32(order)) * np.uint32(0x9E3779B1)
                        found[row - start, mixed >> np.uint32(17)] = 1
            found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
            yield lo + start, lo + stop, found


def fit(texts: pa.Array | pa.ChunkedArray, labels: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> Model:
    """Fit on texts with known languages; the first ``landmarks`` of each language are landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((GRAMS, 0), np.float32))
    of = {name: [i for i, x in enumerate(labels) if x == name][:landmarks] for name in languages}
    chosen = sorted(i for rows in of.values() for i in rows)
    marks = np.concatenate([x for *_, x in presence(texts.take(pa.array(chosen)))])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    into = vectors[:, solid] / np.sqrt(values[solid])
    features = np.concatenate([(x @ marks.T) @ into for *_, x in presence(texts)])
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # Every language counts alike, however many of its rows there are.
    even = 1 / (wanted > 0).sum(axis=0)[wanted.argmax(axis=1)][:, None]
    gram = features.T @ (features * even) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (wanted * even))
    return Model(languages, (marks.T @ (into @ solved)).astype(np.float32))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and confidence for every whole text; one row for each input row.

    ``lang_pred`` is ``und`` and ``score`` 0 for a text that is null or has
    no letter of any script. Ties go to the language that comes first by
    name. Repeated rows and null ids are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value
        names = np.array([*languages, "und"])
        for batch in batches:
            for lo, hi, found in presence(batch.column(1)):
                margins = found @ weights if languages else np.full((hi - lo, 1), -1.0)
                best = margins.argmax(axis=1) if languages else np.zeros(hi - lo, int)
                score = 1 / (1 + np.exp(-4.0 * margins[np.arange(hi - lo), best]))
                unknown = ~batch.column(2).slice(lo, hi - lo).to_numpy(zero_copy_only=False).astype(bool)
                best[unknown] = len(languages)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(names[best].tolist(), pa.string()),
                     pa.array(np.where(unknown, 0.0, score).astype(np.float64))], [id_col, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col), lettered.alias("lettered")).mapInArrow(
        run, f"`{id_col}` {kind}, lang_pred string, score double")


def run_identify_documents(spark: SparkSession, data_dir: str, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """Languages of all documents, learnt from the ``lang`` of two thirds of them.

    The model is fitted on at most ``rows_per_language`` rows of each language.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    sample = labelled_sample(docs.where(~held_out), "doc_id", "lang", rows_per_language)
    model = fit(*sample_texts(docs, sample, "doc_id", "text"))
    found = identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
