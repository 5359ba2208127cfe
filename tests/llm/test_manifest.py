"""Proofs of a dataset's rows against a plain hash tree. All rows are made up."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.manifest import build_manifest, extract_proofs, fold_proof, leaf_hash, proof_hash

SCHEMA = "id long, part string, text string, steps string, node long"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        found += level[i ^ 1:(i ^ 1) + 1]
        i //= 2
    return found


def prove(rows):
    leaves = rows.withColumn("leaf", leaf_hash("id", "part", "text"))
    return extract_proofs(build_manifest(leaves, "part", "id"))


@pytest.fixture(scope="module")
def rows():
    """A group wide enough for a second stored level, small ones, a null and an empty one, a long text and repeated rows."""
    made = [(i * 3 % 2311, "wide", f"row {i} é", "clash", i) for i in range(2311)]
    made += [(i, "", None, None, None) for i in range(5)] + [(i, None, "x", None, None) for i in range(3)]
    made += [(7, "lone", "long " * 300_000, None, None), (8, "twice", "same", None, None), (8, "twice", "same", None, None)]
    return made


def test_proofs_match_a_plain_tree(spark, rows):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: levels_over([plain_leaf(*r[:3]) for r in sorted(groups[g], key=lambda r: r[0])]) for g in names}
    top = levels_over([trees[g][-1][0] for g in names])
    found = prove(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert found.columns == ["id", "part", "text", "node", "leaf", "subroot", "root", "steps"]
    got = found.select("id", "part", "leaf", "subroot", "root", proof_hash(F.col("steps")).alias("proof"),
                       fold_proof(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert len(got) == len(rows)
    for r in got:
        tree, place = trees[r.part], sorted(x[0] for x in groups[r.part]).index(r.id)
        assert (r.leaf, r.subroot, r.root, r.folded) == (tree[0][place], tree[-1][0], top[-1][0], top[-1][0])
        if r.part != "twice":  # either of two equal rows may come first
            assert r.proof == digest(*siblings(tree, place), *siblings(top, names.index(r.part)))


def test_a_changed_row_leads_to_another_root(spark, rows):
    found = prove(spark.createDataFrame(rows[:50], SCHEMA))
    other = found.withColumn("leaf", leaf_hash("id", "part", F.concat("text", F.lit("!"))))
    assert other.where(fold_proof(F.col("leaf"), F.col("steps")) == F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    one = prove(spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == digest("---") and one.steps == []
    assert prove(spark.createDataFrame([], SCHEMA)).count() == 0
