"""Formatted conversations read back exactly, and turn order. All turns are made up."""

import hashlib

from pyspark.sql import functions as F

from trafficlens.llm.chat import BEGIN, NAME, NAME_END, OTHER_END, TEMPLATE, check_chats, format_chats, read_turn

SCHEMA = "conv_id long, turn long, role string, text string, segments string, place string"
MARKS = [BEGIN, NAME, NAME_END, OTHER_END, *[m for t in TEMPLATE.values() for m in (t.before, t.after) if m]]
TRICKY = ["", "\\", "<", "[", "<\\", "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>\\", "[INST[INST]]", "\n$1 \\1", "é😀" * 3,
          "[" + MARKS[0], "".join(MARKS), "\\".join(MARKS), "<\\s>[\\INST]"]


def chats(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def test_every_text_reads_back(spark):
    roles = [*TEMPLATE, "critic", "", None, "[ROLE]", "a[/ROLE]b"]
    rows = [(c, i, role, text) for c, role in enumerate(roles) for i, text in enumerate([*TRICKY, None])]
    formatted = format_chats(chats(spark, rows).repartition(5)).collect()
    assert len(formatted) == len(rows)
    want = {(c, i): (role or "", text or "") for c, i, role, text in rows}
    for r in formatted:
        assert read_turn("".join(s.text for s in r.segments)) == want[r.conv_id, r.place]
        for s in r.segments[1:2]:
            assert not any(m in s.text for m in MARKS)


def test_digests_match_the_source(spark):
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(TRICKY)]
    rows += [(10, None, "assistant", "no number"), (10, 1, "user", None), (10, 1, "user", None), (None, 0, "user", "no id")]
    rows += [(11, i, "assistant", "long " * 1000) for i in range(400)]
    got = {r.conv_id: r for r in check_chats(format_chats(chats(spark, rows))).collect()}
    assert set(got) == {9, 10, 11, None}
    for c, r in got.items():
        own = [(role, text or "") for k, _, role, text in rows if k == c]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert check_chats(format_chats(chats(spark, []))).count() == 0


def test_machine_flags_turns_out_of_order(spark):
    order = ["system", "user", "user", "assistant", "tool", "assistant", "system", "critic", "user"]
    rows = [(1, i, role, "x") for i, role in enumerate(order)] + [(2, 0, "assistant", "x")]
    found = format_chats(chats(spark, rows)).orderBy("conv_id", "place").collect()
    assert [r.valid for r in found] == [True, True, False, True, True, True, False, False, False, False]


def test_training_text_and_learnt_segments(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "critic", "ok")]
    segments = format_chats(chats(spark, rows)).select("place", F.explode("segments").alias("s")).orderBy("place").collect()
    assert "".join(r.s.text for r in segments) == "<s>[INST]hi[/INST]hello</s>[ROLE]critic[/ROLE]ok[/TURN]"
    assert [r.s.text for r in segments if r.s.learn] == ["hello"]
