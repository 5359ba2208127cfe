"""A hash tree over the rows of a dataset, and a proof for every row that it belongs to it.

Each group of rows has a tree of its own over its leaves in order of ids,
and the roots of all groups have one above them. Only every tenth level is
stored. What lies between is computed again, one aligned subtree at a time,
when proofs are drawn: the subtree's task gives every node below it the
siblings on its way up, and keeps no inner node. A subtree has at most
1,024 nodes at its foot, so a group of any size is spread over many tasks.

Rows without a group form one that comes first, rows without an id come
first in their group. Rows that are wholly equal are leaves of their own.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.tables import store

FAN_OUT = 2
STRIDE = 10
SUBTREE = FAN_OUT**STRIDE

STEPS = "array<struct<before:string,after:string>>"
PROOF_COLUMNS = ["subroot", "root", "steps"]


class Manifest(NamedTuple):
    """Stored levels of the groups' trees, from the leaves up, and of the tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]


def leaf_hash(*values: Column | str) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _place(leaves: DataFrame) -> DataFrame:
    """Number the leaves of every tree from 0 (``node``) and add their count (``width``).

    Rows are laid out by ranges of tree and id and counted by range, so no
    task gets a whole tree. Copies of one row spread by their place in the input.
    """
    order = ["tree", "id", "hash", "tie"]
    laid = store(leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order)
                 .sortWithinPartitions(*order).drop("tie")
                 .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "manifest_order")
    runs = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("size").over(tree).alias("width"))
    return store(laid.join(runs, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("node"), "width",
                                                          "hash", "row"), "manifest_leaves")


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(nodes), FAN_OUT)]


def _climb(nodes: list[str], width: int) -> list[list[str]]:
    """All levels of one subtree from its foot; ``width`` is the tree's number of nodes at that level."""
    levels = [nodes]
    while width > 1 and len(levels) <= STRIDE:
        levels.append(_parents(levels[-1]))
        width = -(-width // FAN_OUT)
    return levels


def _build(leaves: DataFrame) -> list[DataFrame]:
    def fold(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        width = nodes["width"][0].as_py()
        return pa.table({"tree": nodes["tree"][:1], "node": [nodes["node"][0].as_py() // SUBTREE],
                         "width": [-(-width // SUBTREE)], "hash": _climb(nodes["hash"].to_pylist(), width)[-1]})

    levels = [_place(leaves)]
    while (levels[-1].agg(F.max("width")).first()[0] or 0) > 1:
        below = levels[-1].where("width > 1").select("tree", "node", "width", "hash")
        subtree = F.floor(F.col("node") / SUBTREE)
        levels.append(store(below.groupBy("tree", subtree).applyInArrow(
            fold, "tree string, node long, width long, hash string"), "manifest_nodes"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree and the stored level where it stands."""
    return reduce(DataFrame.union, [nodes.where("width = 1").select("tree", "hash", F.lit(n).alias("level"))
                                    for n, nodes in enumerate(levels)])


def build_manifest(leaves: DataFrame, group_col: str, id_col: str, hash_col: str = "leaf") -> Manifest:
    """Store the trees over ``leaves``, which has a group, an id and a digest for every row.

    All its columns come back with the proofs.
    """
    # The text of a group, so that null sorts before the empty group.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(hash_col).alias("hash"),
                         F.struct(*[leaves[c] for c in leaves.columns]).alias("row"))
    groups = _build(store(rows, "manifest_rows"))
    roots = _roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "hash",
                                  F.struct("tree", "level").alias("row"))
    return Manifest(groups, _build(roots))


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its way up. ``roots`` has each tree's ``level`` and, for its root, the columns of a proof."""
    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        width = nodes["width"][0].as_py() if nodes.num_rows else 0
        steps = [[] for _ in range(nodes.num_rows)]
        for height, level in enumerate(_climb(nodes["hash"].to_pylist(), width)[:-1]):
            siblings = []
            for i in range(len(level)):
                start = i - i % FAN_OUT
                siblings.append({"before": "".join(level[start:i]), "after": "".join(level[i + 1:start + FAN_OUT])})
            for i, own in enumerate(steps):
                own.append(siblings[i // FAN_OUT**height])
        rest = above["steps"][0].as_py() if above.num_rows else []
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array(above[name][:1].to_pylist() * nodes.num_rows, pa.string()))
        return nodes.append_column("steps", pa.array([own + rest for own in steps], kind))

    known = None
    for n in range(len(levels) - 1, -1, -1):
        above = roots.where(F.col("level") == n).select("tree", F.lit(0).cast("long").alias("node"), *PROOF_COLUMNS)
        if known is not None:
            above = above.unionByName(known.select("tree", "node", *PROOF_COLUMNS))
        nodes = levels[n]
        schema = T.StructType([*nodes.schema, *above.select(*PROOF_COLUMNS).schema])
        known = (nodes.groupBy("tree", F.floor(F.col("node") / SUBTREE).alias("subtree"))
                 .cogroup(above.groupBy("tree", "node")).applyInArrow(extend, schema))
    return known


def extract_proofs(manifest: Manifest) -> DataFrame:
    """The rows given to ``build_manifest`` with ``subroot`` (of their group), ``root`` and ``steps``.

    A step holds the digests before and after the node among its parent's
    children, joined; both are empty for an only child. Columns of these
    names in the rows are replaced.
    """
    top = _roots(manifest.top).select("tree", "level", F.col("hash").alias("subroot"), F.col("hash").alias("root"),
                                      F.array().cast(STEPS).alias("steps"))
    roots = _descend(manifest.top, top).select("row.tree", "row.level", F.col("hash").alias("subroot"), "root", "steps")
    proofs = _descend(manifest.groups, store(roots, "manifest_roots"))
    kept = [c for c in proofs.schema["row"].dataType.names if c not in PROOF_COLUMNS]
    return proofs.select(*[F.col("row")[c].alias(c) for c in kept], *PROOF_COLUMNS)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_hash(steps: Column) -> Column:
    """The digest of a proof's siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
