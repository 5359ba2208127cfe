"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

1. Every text becomes its set of word shingles. Texts with equal sets are one
   unit from here on.
2. A signature has 240 registers. A shingle's hash belongs to one register,
   and the smallest hash of each is kept as its number of leading zeros and
   ten more bits. A register without shingles takes over that of the first
   filled one in an order of its own, so short texts compare as well as long.
3. Bands of registers are hashed. Units that share a band are candidates.
   Within each band value, units are first compared with its most central
   member only; that links most families of copies without listing pairs.
   Band values whose members still lie in different components are then
   searched in full, so that no link is lost: small ones as pairs, large ones
   in blocks that return a spanning forest of their links.
4. Signatures estimate the similarity of candidates, corrected for registers
   that agree by chance. Only clear misses are dropped; all others are
   confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.tables import passing_tables, read_table, store
from trafficlens.llm.texts import LOWER, byte_chunks, find_words, hash_spans, mix, shingles

REGISTERS = 240
MANTISSA_BITS = 10
MISSED = 1e-7  # highest chance that no band finds a pair at the threshold
CHANCE = 0.1699 * 2.0**-MANTISSA_BITS  # share of unequal registers that agree by chance, for sets of like size
FEW = 16  # members up to which a band value is searched as pairs
BLOCK, BLOCK_SHINGLES = 500, 1 << 21
SETS = ["n_shingles", "high", "low"]  # size and fingerprint of a shingle set: equal for equal sets
SLICE = 4096  # shingles that are compared at a time
_EDGES = np.array([(i << 64) // REGISTERS for i in range(REGISTERS)], dtype=np.uint64)
# For every register, the rank at which it would take the value of each one: its own comes first.
_BORROWING = mix(np.arange(REGISTERS**2, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, REGISTERS)
np.fill_diagonal(_BORROWING, 0)
_BORROWING = _BORROWING.argsort(axis=1).argsort(axis=1).astype(np.uint8)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Registers of a sorted, non-empty set of hashes."""
    at = np.searchsorted(hashes, _EDGES)
    filled = np.flatnonzero(np.diff(at, append=len(hashes)))
    least = hashes[at[filled]] - _EDGES[filled]
    bits, exponent = np.frexp((least.astype(np.float64) + 0.5) * (REGISTERS / 2.0**64))
    zeros = np.clip(-exponent, 0, 63).astype(np.uint16)
    values = (zeros << np.uint16(MANTISSA_BITS)) | ((bits - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.uint16)
    if len(filled) == REGISTERS:
        return values
    return values[_BORROWING[:, filled].argmin(axis=1)]


def band_width(similarity: float) -> int:
    """The most registers a band may have so that a pair at the threshold is missed with a chance of ``MISSED``."""
    return max(w for w in range(1, 13) if w == 1 or (1 - similarity**w) ** (REGISTERS // w) <= MISSED)


def _describe(docs: DataFrame, size: int, width: int) -> DataFrame:
    """Size, fingerprint, signature and band values of every text's shingle set."""
    names = ["id", "n_shingles", "high", "low", "registers", "bands"]
    bands = REGISTERS // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands * width + 1, dtype=np.uint64)).reshape(bands, width)
        for batch in batches:
            for lo, hi, data, offsets in byte_chunks(batch.column(1)):
                starts, ends, first = find_words(data, offsets)
                sets = shingles(hash_spans(data, starts, ends, LOWER), first, size)
                prints = np.array([(mix(s).sum(), mix(s ^ np.uint64(0x5BD1E995)).sum()) for s in sets], np.uint64)
                signs = [signature(s) if len(s) else None for s in sets]
                keys = [None if s is None else (mix(s[:bands * width].reshape(bands, width) + salt).sum(axis=1)).view(
                    np.int64) for s in signs]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                    pa.array([None if s is None else s.tobytes() for s in signs], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64()))], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        run, f"id {kind}, n_shingles long, high long, low long, registers binary, bands array<long>")


def _promising(pairs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose estimated similarity is within five standard errors of the threshold, or above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for i in (2, 3))
            n = np.minimum(batch.column(4).to_numpy(), REGISTERS)
            estimate = ((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE)
            near = estimate >= similarity - 5 * np.sqrt(similarity * (1 - similarity) / n)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))

    a = units.select(F.col("unit").alias("a"), F.col("registers").alias("ra"), F.col("n_shingles").alias("na"))
    b = units.select(F.col("unit").alias("b"), F.col("registers").alias("rb"), F.col("n_shingles").alias("nb"))
    alike = F.least("na", "nb") >= similarity * F.greatest("na", "nb") - 1e-9
    both = pairs.join(a, "a").join(b, "b").where(alike).select("a", "b", "ra", "rb", F.least("na", "nb").alias("n"))
    return both.mapInArrow(run, pairs.select("a", "b").schema)


def _sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The shingle set of every text."""
    for _, _, data, offsets in byte_chunks(texts):
        starts, ends, first = find_words(data, offsets)
        yield from shingles(hash_spans(data, starts, ends, LOWER), first, size)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs with 100 * intersection >= percent * union on their full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(_sets(batch.column(2), size), _sets(batch.column(3), size), strict=True):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, pairs.select("a", "b").schema)


def _linked_pairs(pairs: DataFrame, units: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    promising = store(_promising(pairs.distinct(), units, percent / 100), "near_duplicate_pairs")
    return store(_confirmed(promising, texts, size, percent), "near_duplicate_links")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, by place, that connect all that are connected; at most one less than there are sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times[column] > 1)
    common = common[np.argsort(column[common], kind="stable")]
    owner, (_, column) = owner[common], np.unique(column[common], return_inverse=True)
    shared, n = np.zeros((len(sets), len(sets))), np.array([len(s) for s in sets])
    for low in range(0, column.max(initial=-1) + 1, SLICE):
        here = slice(*np.searchsorted(column, [low, low + SLICE]))
        held = np.zeros((len(sets), SLICE), np.float32)
        held[owner[here], column[here] - low] = 1
        shared += held @ held.T
    linked = 100 * shared >= percent * (n[:, None] + n - shared)
    left, links = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        waiting = [start] if left[start] else []
        left[start] = False
        while waiting:
            here = waiting.pop()
            reached = np.flatnonzero(linked[here] & left)
            left[reached] = False
            links += [(here, there) for there in reached.tolist()]
            waiting += reached.tolist()
    return links


def _linked_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within band values of many members, each pair of blocks of members in a task of its own.

    Blocks are bounded by their members and by the size of their shingle sets.
    """
    def search(rows: pa.Table) -> pa.Table:
        links = spanning_links(list(_sets(rows["text"], size)), percent)
        units = rows["unit"]
        return pa.table({name: units.take(pa.array([x[i] for x in links], pa.int64())) for i, name in enumerate("ab")})

    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("volume") / BLOCK_SHINGLES)).cast("int")
    own, other = F.pmod(F.xxhash64("unit"), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "unit", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    kind = members.schema["unit"].dataType.simpleString()
    found = dealt.join(texts.withColumnRenamed("id", "unit"), "unit").groupBy("band", "i", "j").applyInArrow(
        search, f"a {kind}, b {kind}")
    return found.distinct()


def _linked_units(docs: DataFrame, described: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Component (``component``) of every unit (``node``) that has a link."""
    chosen = groups.select(F.col("unit").alias("id"), *SETS)
    units = store(described.join(chosen, ["id", *SETS], "left_semi").dropDuplicates(["id", *SETS])
                  .withColumnRenamed("id", "unit"), "near_duplicate_units")

    bands = units.select("unit", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("volume")).where("members > 1")
    members = store(bands.drop("n_shingles").join(shared, "band"), "near_duplicate_bands")
    # Only texts that share a band value are ever compared, so all others are left behind here, once.
    texts = store(docs.join(members.select(F.col("unit").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]),
                  "near_duplicate_texts")
    central = members.groupBy("unit").agg(F.sum("members").alias("central"))
    open_bands = members.join(central, "unit").select("band", "unit", "central")
    leader = open_bands.groupBy("band").agg(F.max_by("unit", F.struct("central", -F.col("unit"))).alias("a"))
    pairs = open_bands.join(leader, "band").where("unit != a").select("a", F.col("unit").alias("b"))
    links = _linked_pairs(pairs, units, texts, shingle, percent)
    components = store(connected_components(links), "near_duplicate_components")

    # Band values whose members lie in one component have no more links to offer.
    placed = members.join(components.withColumnRenamed("node", "unit"), "unit", "left").select(
        "band", "unit", "members", "volume", F.coalesce("component", "unit").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    rest = store(placed.join(mixed, "band", "left_semi"), "near_duplicate_bands")
    if rest.isEmpty():
        return components
    few = rest.where(F.col("members") <= FEW)
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, F.col("x.band") == F.col("y.band")).where("x.component < y.component").select(
        F.col("x.unit").alias("a"), F.col("y.unit").alias("b"))
    more = _linked_pairs(pairs, units, texts, shingle, percent)
    many = store(_linked_blocks(rest.where(F.col("members") > FEW), texts, shingle, percent), "near_duplicate_links")
    return connected_components(links.union(more).union(many))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Component of near-duplicates for every document; one row for each input row.

    Texts are linked if their sets of ``shingle`` lower-cased words (A to Z)
    share ``percent`` of their union. Returns the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the document's own). Null, empty and blank texts link
    with nothing. Rows that repeat an id count as one document in links. A
    row without id is kept and has no component.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = store(_describe(docs, shingle, band_width(percent / 100)), "near_duplicate_sets")
    groups = store(described.where("n_shingles > 0 and id is not null").groupBy(*SETS).agg(F.min("id").alias("unit")),
                   "near_duplicate_units")
    with passing_tables(docs.sparkSession):
        components = store(_linked_units(docs, described, groups, shingle, percent), "near_duplicate_components", keep=True)

    placed = groups.join(components.withColumnRenamed("node", "unit"), "unit", "left").select(
        *SETS, F.coalesce("component", "unit").alias("component"))
    return described.drop("registers", "bands").join(placed, SETS, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
