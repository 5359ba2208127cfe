"""Conversations as training text, with a flag on every segment that says whether it is to be learnt.

A template states for each role the marks around its turns, whether the
model learns them, and which roles it may follow. These roles are the states
of a machine that walks through each conversation. A turn that may not
follow its predecessor is kept and flagged, and the walk goes on from it.

Marks of the template that occur inside a text are escaped with a backslash
after their first character. So marks stand only where a turn begins or
ends, and every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Turn(NamedTuple):
    """Marks before and after a role's text, whether it is learnt, and the roles it may follow (None: it may begin)."""

    before: str
    after: str
    learn: bool
    follows: tuple[str | None, ...]


TEMPLATE = {
    "system": Turn("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", False, (None,)),
    "user": Turn("[INST]", "[/INST]", False, (None, "system", "assistant")),
    "tool": Turn("[TOOL_RESULTS]", "[/TOOL_RESULTS]", False, ("assistant",)),
    "assistant": Turn("", "</s>", True, ("user", "tool")),
}
BEGIN = "<s>"
# Turns of any other role: its name stands between the first two marks.
NAME, NAME_END, OTHER_END = "[ROLE]", "[/ROLE]", "[/TURN]"

CHECKS = {"n_turns": T.LongType(), "turns_sha256": T.StringType(), "loss_chars": T.LongType(),
          "loss_sha256": T.StringType(), "formatted_chars": T.LongType()}


def _inside_marks(template: Mapping[str, Turn]) -> str:
    """Matches a mark's first character and the backslashes after it, where the rest of a mark follows."""
    marks = {BEGIN, NAME, NAME_END, OTHER_END} | {m for t in template.values() for m in (t.before, t.after) if m}
    firsts = "".join(sorted({re.escape(m[0]) for m in marks}))
    return rf"([{firsts}]\\*)(?={'|'.join(sorted(re.escape(m[1:]) for m in marks))})"


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", template: Mapping[str, Turn] = TEMPLATE) -> DataFrame:
    """A row for every turn: the conversation's id, ``place`` (from 0), ``valid`` and ``segments`` (``text``, ``learn``).

    A conversation's segments in order of place, joined, are its training
    text. Turns are ordered by number, nulls first, then role and text.
    Repeated turns stay, each in its place. Null texts and roles count as
    empty ones; rows without an id form one conversation.
    """
    marks = _inside_marks(template)

    def escape(text: Column) -> Column:
        return F.regexp_replace(text, marks, r"$1\\")

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    walk = Window.partitionBy("id").orderBy("turn", "role", "text")
    rows = rows.select("id", "role", "text", (F.row_number().over(walk) - 1).alias("place"),
                       F.lag("role").over(walk).alias("state"))
    before, after = F.concat(F.lit(NAME), escape(F.col("role")), F.lit(NAME_END)), F.lit(OTHER_END)
    learn = valid = F.lit(False)
    for name, turn in template.items():
        here = F.col("role") == name
        before, after = F.when(here, turn.before).otherwise(before), F.when(here, turn.after).otherwise(after)
        learn = F.when(here, turn.learn).otherwise(learn)
        may = F.when(F.col("place") == 0, None in turn.follows).otherwise(F.col("state").isin([r for r in turn.follows if r]))
        valid = F.when(here, may).otherwise(valid)
    begin = F.when(F.col("place") == 0, BEGIN).otherwise("")
    segments = F.array(*[F.struct(part.alias("text"), flag.alias("learn")) for part, flag in (
        (F.concat(begin, before), F.lit(False)), (escape(F.col("text")), learn), (after, F.lit(False)))])
    return rows.select(F.col("id").alias(id_col), "place", valid.alias("valid"), segments.alias("segments"))


def read_turn(text: str, template: Mapping[str, Turn] = TEMPLATE) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    marks = _inside_marks(template)
    text = text.removeprefix(BEGIN)
    if text.startswith(NAME):
        role, _, body = text.removeprefix(NAME).removesuffix(OTHER_END).partition(NAME_END)
        return unescape(role, marks), unescape(body, marks)
    role = max((r for r, t in template.items() if text.startswith(t.before)), key=lambda r: len(template[r].before))
    return role, unescape(text.removeprefix(template[role].before).removesuffix(template[role].after), marks)


def unescape(text: str, marks: str) -> str:
    return re.sub(marks, lambda m: m[0][:-1], text) if "\\" in text else text


def check_chats(formatted: DataFrame, id_col: str = "conv_id", template: Mapping[str, Turn] = TEMPLATE) -> DataFrame:
    """Read formatted conversations back and return what each held, to compare with its source.

    One row for each: ``n_turns``; ``turns_sha256`` over role, line feed, text
    and line feed of every turn; ``loss_chars`` and ``loss_sha256`` of all text
    to be learnt, without escapes; ``formatted_chars``. Turns pass by in
    order, so a conversation of any length takes no more memory than a batch.
    """
    marks = _inside_marks(template)

    def digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, turns in groupby(rows, key=lambda row: row["id"]):
            n = chars = total = 0
            whole, loss = hashlib.sha256(), hashlib.sha256()
            for n, turn in enumerate(turns, 1):
                text = "".join(s["text"] for s in turn["segments"])
                whole.update("{}\n{}\n".format(*read_turn(text, template)).encode())
                learnt = "".join(unescape(s["text"], marks) for s in turn["segments"] if s["learn"])
                loss.update(learnt.encode())
                chars, total = chars + len(learnt), total + len(text)
            yield key, n, whole.hexdigest(), chars, loss.hexdigest(), total

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("id").type
            rows = chain(batch.to_pylist(), (row for later in batches for row in later.to_pylist()))
            for found in batched(digests(rows), 10_000):
                ids, *columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], ["id", *CHECKS])

    rows = formatted.select(F.col(id_col).alias("id"), "place", "segments")
    schema = T.StructType([rows.schema["id"], *[T.StructField(name, kind) for name, kind in CHECKS.items()]])
    ordered = rows.repartition("id").sortWithinPartitions("id", "place").select("id", "segments")
    return ordered.mapInArrow(read, schema).withColumnRenamed("id", id_col)
