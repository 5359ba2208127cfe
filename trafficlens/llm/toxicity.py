"""Toxicity by severity grade, with cumulative-link ordinal regression on sparse text features.

Features are words and the first letters of words whose share among toxic
texts differs clearly from that among others; their value grows with how
dense they are in a text. All grades share one weight per feature. Ordered
thresholds on the weighted sum give the chance of each grade or worse, and
the sum of those chances is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.quality import CORE
from trafficlens.llm.tables import labelled_sample, read_table, remainder, sample_texts
from trafficlens.llm.texts import byte_chunks, find_words, hash_spans

STEMS = (4, 5, 6)  # lengths in bytes of the word beginnings that are features
ROWS_PER_LABEL = 4000
LEAST_TEXTS, LEAST_DEVIATION = 5, 5.5
STEPS, RATE, DECAY = 400, 0.05, 1e-4


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one for each grade above 0


def _hashes(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Feature hashes of a run of texts, the text each belongs to, and the texts' numbers of words."""
    for lo, hi, data, offsets in byte_chunks(texts):
        starts, ends, first = find_words(data, offsets)
        text = np.repeat(np.arange(hi - lo), np.diff(first))
        whole = hash_spans(data, starts, ends, CORE)
        found, owner = [whole], [text]
        for length in STEMS:
            long = ends - starts > length
            found.append(hash_spans(data, starts[long], starts[long] + length, CORE) + np.uint64(length))
            owner.append(text[long])
        yield lo, hi, np.concatenate(found), np.concatenate(owner), np.diff(first)


def _values(found: np.ndarray, owner: np.ndarray, words: np.ndarray,
            features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of every feature that occurs: the log of its occurrences in a thousand words."""
    if not len(features):
        return owner[:0], owner[:0], np.zeros(0)
    maybe = np.zeros(1 << 16, bool)
    maybe[features >> np.uint64(48)] = True
    near = maybe[found >> np.uint64(48)]
    found, owner = found[near], owner[near]
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    hit = features[at] == found
    cells, counts = np.unique(owner[hit] * len(features) + at[hit], return_counts=True)
    text, feature = cells // len(features), cells % len(features)
    return text, feature, np.log1p(1000 * counts / words[text])


def select_features(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes whose share of toxic texts is far from the average, and whether it is above."""
    seen = []
    for lo, _, found, owner, _ in _hashes(texts):
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        seen.append((found[new], toxic[lo + owner[new]]))
    if not seen or not 0 < toxic.mean() < 1:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes, marks = map(np.concatenate, zip(*seen, strict=True))
    features, place, texts_with = np.unique(hashes, return_inverse=True, return_counts=True)
    share = toxic.mean()
    surplus = np.bincount(place, marks) - share * texts_with
    far = np.abs(surplus) >= LEAST_DEVIATION * np.sqrt(texts_with * share * (1 - share))
    kept = far & (texts_with >= LEAST_TEXTS)
    return features[kept], surplus[kept] > 0


def fit(texts: pa.Array | pa.ChunkedArray, toxic: Sequence[int], grades: int = 3) -> Model:
    """Learn severity grades 0 to ``grades - 1`` from texts marked toxic (1) or not (0).

    The marks say nothing on how bad a text is. So toxic texts are put into
    grades of equal size by how dense the features of toxic texts are in
    them.
    """
    toxic = np.array(toxic, float)
    features, bad = select_features(texts, toxic) if len(toxic) else (np.zeros(0, np.uint64), np.zeros(0, bool))
    parts = [(lo + t, f, v) for lo, _, found, owner, words in _hashes(texts)
             for t, f, v in [_values(found, owner, words, features)]]
    weights, thresholds = np.zeros(len(features)), 1.0 + np.arange(grades - 1.0)
    if not len(features):
        return Model(features, weights, thresholds + 10)
    text, feature, value = map(np.concatenate, zip(*parts, strict=True))
    density = np.bincount(text, value * bad[feature], len(toxic))
    cuts = np.quantile(density[toxic > 0], np.arange(1, grades - 1) / (grades - 1))
    grade = np.where(toxic > 0, 1 + np.searchsorted(cuts, density, side="left"), 0)
    worse = grade[:, None] >= np.arange(1, grades)
    params = np.concatenate([weights, [thresholds[0]], np.log(np.diff(thresholds))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, first, gaps = np.split(params, [len(features), len(features) + 1])
        thresholds = np.cumsum(np.concatenate([first, np.exp(gaps)]))
        total = np.bincount(text, weights[feature] * value, len(toxic))
        off = 1 / (1 + np.exp(-np.clip(total[:, None] - thresholds, -40, 40))) - worse
        pull = -off.mean(axis=0)[::-1].cumsum()[::-1]  # a threshold moves all those above it
        slope = np.concatenate([np.bincount(feature, off.sum(axis=1)[text] * value, len(features)) / len(toxic)
                                + DECAY * weights, pull[:1], pull[1:] * np.exp(gaps)])
        m += 0.1 * (slope - m)
        v += 0.01 * (slope**2 - v)
        params = params - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights, first, gaps = np.split(params, [len(features), len(features) + 1])
    return Model(features, weights, np.cumsum(np.concatenate([first, np.exp(gaps)])))


def grade_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every whole text; one row for each input row.

    Returns the id, ``expected_severity`` (0 to the highest grade),
    ``grade`` (the highest one that is more likely reached than not) and
    ``toxic`` (grade 1 or more). Null, empty and blank texts have no
    features. Repeated rows and null ids are kept; other columns are not
    read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, thresholds = shared.value
        for batch in batches:
            for lo, hi, found, owner, words in _hashes(batch.column(1)):
                text, feature, value = _values(found, owner, words, features)
                total = np.bincount(text, weights[feature] * value, hi - lo)
                reached = 1 / (1 + np.exp(-np.clip(total[:, None] - thresholds, -40, 40)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(reached.sum(axis=1)),
                     pa.array((reached > 0.5).sum(axis=1), pa.int32())], [id_col, "expected_severity", "grade"])

    kind = docs.schema[id_col].dataType.simpleString()
    graded = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, expected_severity double, grade int")
    return graded.withColumn("toxic", F.col("grade") > 0)


def run_grade_documents(spark: SparkSession, data_dir: str, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """Severity of all documents, learnt from at most ``rows_per_label`` rows of each ``labels.toxic``.

    A fifth of the documents, by the checksum of the id, is never learnt from.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learnt_from = labels.where(remainder("doc_id", 5) != 0)
    sample = labelled_sample(learnt_from, "doc_id", "toxic", rows_per_label)
    return grade_toxicity(docs, fit(*sample_texts(docs, sample, "doc_id", "text")))
