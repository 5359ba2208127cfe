"""Divergence between sources against a plain version in whole numbers. All texts are made up."""

import collections
import random
import re

import numpy as np

from trafficlens.llm import divergence
from trafficlens.llm.divergence import count_terms, rates, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, lang string, source string, text string, item string, rank int"


def plain(rows, least, top):
    counts, docs, sources = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), {}
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        sources.setdefault(lang, set()).add(source)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def rate(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: rate(counts[lang, s]) for s in names}
        whole = rate(sum((counts[lang, s] for s in names), collections.Counter()))
        for s in names:
            parts = {"pair": [(o, sum((own[s][t] - own[o][t])**2 // own[o][t] for t in kept)) for o in names - {s}],
                     "term": [(t, (own[s][t] - whole[t])**2 // whole[t]) for t in kept
                              if counts[lang, s][t] and own[s][t] > whole[t]]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)
                          if part == "pair" or rank <= top]
    return sorted(found)


def made_up_rows():
    draw = random.Random(3)
    words = ["alpha", "Beta", "ÉTÉ", "été", "日本", "x", "don't", "b2b", "naïve"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, draw.choice(["en", "fr", None]), draw.choice(["web", "news", None, "mail"]),
             draw.choice([" ", "\n", "\x00", "-"]).join(draw.choices(words, k=draw.randrange(30))), "clash", 1) for i in range(120)]
    rows += [(200, "lone", "web", "one text", None, None), (201, "lone", "news", None, None, None), (202, "en", "dry", " 12 ", None, None)]
    return rows + rows[:9] + [(203, "en", "web", "alpha Beta " * 200_000, None, None)]


def test_divergences_match_a_plain_version(spark):
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top=6)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 3, 6)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_shards_and_matrices_give_the_same(spark, monkeypatch):
    rows = made_up_rows()
    for name, value in (("SHARD_TERMS", 5), ("MATRIX_CELLS", 8)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA), top=6).collect())) == plain(rows, 3, 6)


def test_rare_terms_go_and_every_source_is_listed(spark):
    rows = [(1, "en", "a", "red red", None, None), (2, "en", "b", "red blue", None, None), (3, "en", "c", "", None, None)]
    found = {r.term: sorted(map(tuple, r.by)) for r in count_terms(spark.createDataFrame(rows, SCHEMA), least_docs=2).collect()}
    assert found == {None: [("a", 0), ("b", 0), ("c", 0)], "red": [("a", 2), ("b", 1)]}


def test_rates_are_exact_for_large_counts():
    for count, total, terms in ((0, 0, 1), (10**14, 10**14, 9), (987_654_321_012, 10**13 + 7, 123_457)):
        assert rates(np.array([count]), total, terms)[0] == 1 + 10**9 * (count + 1) // (total + terms)
