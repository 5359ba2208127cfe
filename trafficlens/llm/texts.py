"""Arrow text batches as byte arrays: words, word hashes and shingles without Python strings.

A word is a run of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 18
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
AS_IS = np.arange(1, 257, dtype=np.uint64)
LOWER = AS_IS.copy()
LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_chunks(column: pa.Array | pa.ChunkedArray,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first and the past-the-last row, the bytes of those texts and
    their offsets in them. A null text has no bytes. A text longer than the
    limit comes alone, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        hi = min(hi, n)
        yield lo, hi, raw[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for every text the index of its first word (one more at the end)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~BLANK[data]
    cut = offsets[1:-1]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = cut[(cut > 0) & (cut < len(data))]
    starts[inner] = solid[inner + 1]
    ends[inner - 1] = solid[inner]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = AS_IS) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; ``values`` says what each byte counts as."""
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, given its word hashes.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    rolled = words
    for j in range(1, min(size, len(words))):
        rolled = mix(rolled[:-1] * np.uint64(31) + words[j:])
    found = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if hi - lo >= size:
            found.append(np.unique(rolled[lo:hi - size + 1]))
        elif hi > lo:
            whole = words[lo:lo + 1]
            for j in range(lo + 1, hi):
                whole = mix(whole * np.uint64(31) + words[j:j + 1])
            found.append(mix(whole + np.uint64(hi - lo)))
        else:
            found.append(words[:0])
    return found


def with_word_counts(rows: DataFrame, text_col: str, count_col: str = "size") -> DataFrame:
    """Replace a text column by its number of words; a null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            counts = [np.zeros(0, np.int64)]
            for _, _, data, offsets in byte_chunks(batch.column(at)):
                counts.append(np.diff(find_words(data, offsets)[2]))
            rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != text_col]
            names, columns = zip(*rest, strict=True)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts), pa.int64())],
                                             [*names, count_col])

    return rows.mapInArrow(run, rows.drop(text_col).schema.add(count_col, "long"))
