"""Quality classifier: random-indexing word vectors, pooled by document, and a small network.

Every word has a fixed random direction. Its vector is the sum of the
directions of the words around it, over the whole corpus. How a word is
written (capitals, symbols, a repeat of the word before) counts as a word of
its own that follows it, so junk of unknown words is still recognised. A
document is the mean vector of its words beside that of their marks. A
network with two layers tells good from bad ones; a temperature fitted on
rows set aside makes its outputs honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import labelled_sample, read_table, remainder, sample_texts
from trafficlens.llm.texts import byte_chunks, find_words, hash_spans, mix

WORDS, MARKS, SIZE = 1 << 13, 64, 32
REACH = 2  # neighbours on each side that count as context
RARE = 1e-3  # words with a larger share of the corpus weigh less
ROWS_PER_LABEL = 4000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 64, 3e-3, 1e-3
THRESHOLD = 0.3

_byte = np.arange(256)
_upper, _lower = (_byte >= 65) & (_byte <= 90), (_byte >= 97) & (_byte <= 122)
_word_byte = _upper | _lower | (_byte > 127) | ((_byte >= 48) & (_byte <= 57))
_common = np.isin(_byte, [ord(c) for c in ".,;:'\"-()?"])
# What bytes add to a word's hash: letters in lower case, punctuation nothing.
CORE = np.where(_word_byte, _byte + 1 + 32 * _upper, 0).astype(np.uint64)
UPPER, LOWERCASE, SYMBOL = _upper, _lower, ~(_word_byte | _common) & (_byte > 32)

_seed = mix(np.arange((WORDS + MARKS) * 2, dtype=np.uint64) + np.uint64(99)).reshape(-1, 2)
DIRECTION = (_seed % np.uint64(SIZE)).astype(np.int64)  # each word's two nonzero places
SIGN = np.where(_seed >> np.uint64(63), 1.0, -1.0)


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def tokens(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Numbers of words and marks in turn, and where each text's begin (one more at the end)."""
    for lo, hi, data, offsets in byte_chunks(texts):
        starts, ends, first = find_words(data, offsets)
        words = hash_spans(data, starts, ends, CORE)

        def count(kind: np.ndarray, data=data, starts=starts, ends=ends) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
            return total[ends] - total[starts]

        shout = (count(UPPER) > 1) & (count(LOWERCASE) == 0)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[first[:-1][first[:-1] < len(words)]] = False
        out = np.empty(2 * len(words), np.int64)
        out[::2] = words % np.uint64(WORDS)
        out[1::2] = WORDS + shout + 2 * np.minimum(count(SYMBOL), 3) + 8 * again
        yield lo, hi, out, 2 * first


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all words and marks, from their contexts in every text.

    Tasks sum contexts for their own rows; Spark adds the sums up by word.
    The result has a fixed number of rows, whatever the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((WORDS + MARKS) * SIZE), np.zeros(WORDS + MARKS)
        for batch in batches:
            for _, _, found, first in tokens(batch.column(0)):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                places, signs = [], []
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    left, right = found[:-step][near], found[step:][near]
                    for word, other in ((left, right), (right, left)):
                        places.append((word[:, None] * SIZE + DIRECTION[other]).ravel())
                        signs.append(SIGN[other].ravel())
                total += np.bincount(np.concatenate(places), np.concatenate(signs), len(total))
                seen += np.bincount(found, minlength=len(seen))
        rows = np.flatnonzero(seen)
        sums = np.column_stack([total.reshape(-1, SIZE)[rows], seen[rows]]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), SIZE + 1).cast(
                pa.list_(pa.float32()))], ["word", "sums"])

    parts = docs.select(text_col).mapInArrow(run, "word long, sums array<float>")
    sums = parts.groupBy("word").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(SIZE + 1)]).toArrow()
    table = np.zeros((WORDS + MARKS, SIZE + 1))
    table[sums["word"].to_numpy()] = np.column_stack([sums[f"s{i}"].to_numpy() for i in range(SIZE + 1)])
    vectors, seen = table[:, :-1], table[:, -1:]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    weight = RARE / (RARE + seen / max(seen.sum(), 1))
    weight[WORDS:] = 1
    return (vectors * weight).astype(np.float32)


def pooled(texts: pa.Array | pa.ChunkedArray, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The mean vector of every text's words beside that of its marks; zeros without words."""
    for lo, hi, found, first in tokens(texts):
        rows = np.zeros((hi - lo, 2 * SIZE), np.float32)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            at, n = first[full] // 2, (np.diff(first)[full] // 2)[:, None]
            rows[full, :SIZE] = np.add.reduceat(vectors[found[::2]], at) / n
            rows[full, SIZE:] = np.add.reduceat(vectors[found[1::2]], at) / n
        yield lo, hi, rows


def _forward(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh((rows - net.mean) / net.scale @ net.first + net.first_bias)
    return hidden, hidden @ net.second + net.second_bias


def probability(net: Network, rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(net, rows)[1] / net.temperature, -40, 40)))


def train(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    width = 2 * SIZE
    if not len(rows):
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(rows))
    aside, used = order[:len(rows) // 5], order[len(rows) // 5:]
    params = [draw.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN),
              np.zeros(1)]
    mean, scale = rows[used].mean(axis=0), rows[used].std(axis=0) + 1e-3
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(EPOCHS):
        for part in np.array_split(draw.permutation(used), max(1, len(used) // BATCH)):
            step += 1
            x = (rows[part] - mean) / scale
            hidden = np.tanh(x @ params[0] + params[1])
            off = (1 / (1 + np.exp(-np.clip(hidden @ params[2] + params[3], -40, 40))) - good[part]) / len(part)
            back = off[:, None] * params[2] * (1 - hidden**2)
            slopes = [x.T @ back, back.sum(axis=0), hidden.T @ off, off.sum(keepdims=True)]
            for p, (m, v), g in zip(params, moments, slopes, strict=True):
                g = g + DECAY * p
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net = Network(mean, scale, *params[:3], float(params[3][0]), 1.0)
    if len(aside):
        raw = _forward(net, rows[aside])[1]
        heat = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(good[aside] > 0, -raw, raw) / t).mean() for t in heat]
        net = net._replace(temperature=float(heat[int(np.argmin(loss))]))
    return net


def score_quality(docs: DataFrame, vectors: np.ndarray, net: Network, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Probability that each whole text is good; one row for each input row.

    Null, empty and blank texts get the score of a text without words.
    Repeated rows and null ids are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, tuple(net)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, net = shared.value[0], Network(*shared.value[1])
        for batch in batches:
            for lo, hi, rows in pooled(batch.column(1), vectors):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(
                    probability(net, rows).astype(np.float64))], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def drop_rejected(docs: DataFrame, vectors: np.ndarray, net: Network, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``THRESHOLD`` or more, with all their columns.

    Rows are judged where they lie, so none is moved or joined. Null, empty
    and blank texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, tuple(net)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, net = shared.value[0], Network(*shared.value[1])
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            for lo, hi, rows in pooled(text, vectors):
                yield batch.slice(lo, hi - lo).filter(pa.array(probability(net, rows) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def learn_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> tuple[np.ndarray, Network]:
    """Word vectors of all ``docs`` (``doc_id``, ``text``) and a network that knows ``labels.quality``.

    A fifth of the documents is held out by the checksum of its id. Of the
    others, at most ``rows_per_label`` of each label are learnt from.
    """
    sample = labelled_sample(labels.where(remainder("doc_id", 5) != 0), "doc_id", "quality", rows_per_label)
    texts, good = sample_texts(docs, sample, "doc_id", "text")
    vectors = word_vectors(docs)
    rows = np.concatenate([np.zeros((0, 2 * SIZE), np.float32), *[x for *_, x in pooled(texts, vectors)]])
    return vectors, train(rows.astype(np.float64), np.array(good, float))


def classify_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """Score every row of ``docs`` with what ``learn_quality`` learns from them."""
    held_out = remainder("doc_id", 5) == 0
    scored = score_quality(docs, *learn_quality(docs, labels, rows_per_label))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
