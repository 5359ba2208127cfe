"""Byte-pair encoding and decoding with a public vocabulary, by dynamic programming over prefixes.

The encoding of a word's prefix always ends in one certain token, and that
token follows the encoding of the shorter prefix before it. So the encoder
walks once over a word. At every position an automaton lists the tokens that
end there; the one whose predecessor it may follow is stored as that
prefix's last token. Back-pointers from the end then give the ids. Time
grows with the length of the word, also for a word of a million characters.

Two tokens may stand side by side if merging their joined characters gives
those two again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = "\n"  # stands for the end of a word; no token holds it, as line feeds are written in another way
# Members of the classes of letters and of numbers among Latin characters.
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-\u024f", r"\p{N}": "0-9²³¹¼½¾"}
# Characters beyond Latin letters, and separators that only some libraries take for blanks.
NOT_LATIN = re.compile("[\x1c-\x1f\u0250-\U0010ffff]")
# Bytes that are no printable Latin-1 letter are written as the letters from U+0100 on, in order.
HIGH_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
REMEMBERED = 300_000  # words, and pieces of text, whose ids a worker remembers; for speed only


class PairEncoder:
    """Encodes texts as the vocabulary file's own library does, and decodes ids to text."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary``: the JSON text of a tokenizer file whose model is BPE."""
        spec = json.loads(vocabulary)
        model = spec["model"]
        self._suffix = model["end_of_word_suffix"] or ""
        self._rules = Tokenizer.from_str(vocabulary)  # for its normal form and its word pattern
        splits = [r["pattern"]["Regex"] for r in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
                  if r["type"] == "Split" and r["invert"] and r["behavior"] == "Removed"]
        steps = [r["type"] for r in (spec["normalizer"] or {}).get("normalizers", [])]
        self._pattern = None
        if len(splits) == 1 and steps == ["NFC", "Replace", "Lowercase"]:
            for name, members in LATIN_CLASSES.items():
                splits[0] = splits[0].replace(name, members)
            self._pattern = re.compile(splits[0])
        self.names = {i: name for name, i in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in self._special.items()}
        marks = sorted(self._special, key=len, reverse=True)
        self._marks = re.compile("|".join(map(re.escape, marks)) or r"(?!)")
        self._ids = {self._inner(name): i.to_bytes(4, "little") for name, i in model["vocab"].items()}
        self._halves: dict[str, tuple[int, str, str]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(self._inner, merge if isinstance(merge, list) else merge.split(" "))
            if self._halves.setdefault(left + right, (rank, left, right))[0] != rank:
                raise ValueError(f"the vocabulary makes {left + right!r} in two ways, so prefixes have no unique end")
        self._ends = ahocorasick.Automaton()
        for name in self._ids:
            if name in self._halves or len(name.removesuffix(END)) == 1:
                self._ends.add_word(name, name)
        self._ends.make_automaton()
        self._fits = lru_cache(maxsize=1 << 18)(self._may_follow)
        self._known_pieces: dict[str, bytes] = {}
        self._known_words: dict[str, bytes] = {}

    def _inner(self, name: str) -> str:
        return name[:-len(self._suffix)] + END if self._suffix and name.endswith(self._suffix) else name

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both tokens gives the two again.

        Taking the later made of the two apart, again and again, shows which
        parts met at the border and until when. If a merge across the border
        was due before that, the two tokens never come about.
        """
        until = len(self._halves)
        while True:
            across = self._halves.get(left + right)
            if across and across[1:] == (left, right) and across[0] < until:
                return False
            made_left, made_right = (self._halves[x][0] if x in self._halves else -1 for x in (left, right))
            if made_left > made_right:
                until, left = made_left, self._halves[left][2]
            elif made_right >= 0:  # the same merge takes place at the border before it does right of it
                until, right = made_right + 1, self._halves[right][1]
            else:
                return True

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, written in the vocabulary's own alphabet, as little-endian 32-bit numbers."""
        text = word + END if self._suffix else word
        last: list[str | None] = ["", *[None] * len(text)]
        fits = self._fits
        for end, token in self._ends.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - len(token)]
                if before == "" or (before is not None and fits(before, token)):
                    last[end + 1] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            if token is None:
                raise ValueError(f"the vocabulary has no token for a part of {word[:40]!r}")
            ids.append(self._ids[token])
            at -= len(token)
        return b"".join(reversed(ids))

    def _encode_latin(self, piece: str) -> bytes:
        """Ids of a run of Latin characters without blanks."""
        return b"".join([self._remembered(self._known_words, word, self._encode_plain)
                         for word in self._pattern.findall(piece.lower())])

    def _encode_plain(self, word: str) -> bytes:
        """Ids of a word in plain letters; each of its bytes becomes a letter of the vocabulary's alphabet."""
        return self.encode_word(word if word.isascii() else word.encode().decode("latin-1").translate(HIGH_BYTES))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a run of characters without blanks: special tokens as they stand, the rest by words."""
        found, at = [], 0
        for mark in [*self._marks.finditer(piece), None]:
            if plain := piece[at:mark.start() if mark else len(piece)]:
                normal = self._rules.normalizer.normalize_str(plain)
                found += [self.encode_word(word) for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(normal)]
            if mark:
                found.append(self._special[mark.group()].to_bytes(4, "little"))
                at = mark.end()
        return b"".join(found)

    @staticmethod
    def _remembered(known: dict[str, bytes], key: str, encode: Callable[[str], bytes]) -> bytes:
        ids = known.get(key)
        if ids is None:
            ids = encode(key)
            if len(known) >= REMEMBERED:
                known.clear()
            if len(key) < 100:
                known[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit numbers.

        No word reaches over a blank, so each run between blanks is encoded
        once and remembered. Latin text is in normal form but for its
        capitals, so the vocabulary's word pattern applies to it directly;
        other texts go through the vocabulary's own rules.
        """
        known, encode = self._known_pieces, self._encode_piece
        if self._pattern and not NOT_LATIN.search(text) and not self._marks.search(text):
            pieces, encode = text.split(), self._encode_latin
        else:
            for blank in "\t\n\v\f\r":
                text = text.replace(blank, " ")
            pieces = text.split(" ")
        return b"".join([known.get(piece) or self._remembered(known, piece, encode) for piece in pieces if piece])

    def decode(self, ids: bytes) -> str:
        """The tokens' own text with a space between any two, as this vocabulary's file asks for."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


_encoders: dict[str, PairEncoder] = {}


def encoder_for(vocabulary: str) -> PairEncoder:
    """One encoder for each worker process, with what it remembers."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = PairEncoder(vocabulary)
    return _encoders[vocabulary]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text and what they decode to.

    Returns a row for every input row: the id column, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit numbers) and
    ``decoded_sha256``; with ``keep_ids`` also ``token_ids``. A null or
    empty text has no tokens. Repeated rows and null ids are kept; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                found = [pa.array([len(x) // 4 for x in ids], pa.int64()),
                         pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                         pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids])]
                if keep_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                    found.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), *found], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", token_ids array<int>" * keep_ids)


def read_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id"), F.col("text"))
    return encode_texts(docs, read_vocabulary(spark), keep_ids=False)
