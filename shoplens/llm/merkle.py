"""A hash tree over a dataset: one root for all rows, and a proof for each row.

Every source has a tree of its rows in ascending order of ids, and the roots of
the sources have one above them. ``FANOUT`` neighbouring nodes are hashed to one
of the next level. Rows are handled in superblocks of ``BLOCK`` neighbours, so a
source of any size is spread over many tasks.

Going up, each superblock is reduced to its top node, and the tops are the nodes
of the next step. Going down, the nodes of a superblock are cogrouped with what
they need from outside it: the siblings of their top on the way to the root. One
function then finishes the reduction within the block, joins each node's siblings
there with the outer ones, and folds a node found today up to the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.operators.ranking import global_row_number

FANOUT, BLOCK = 16, 16 ** 3
_OUTER = "before array<string>, after array<string>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value; '-' for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a block, lowest first: up to its only node if it is a whole tree, else as many as a full block has."""
    levels, size = [nodes], BLOCK
    while len(levels[-1]) > 1 if whole else size > 1:
        low = levels[-1]
        levels.append([digest(*low[i:i + FANOUT]) for i in range(0, len(low), FANOUT)])
        size //= FANOUT
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For each level below the top: the joined digests left and right of the node in its run."""
    before, after = [], []
    for level in levels[:-1]:
        start = place - place % FANOUT
        before.append("".join(level[start:place]))
        after.append("".join(level[place + 1:start + FANOUT]))
        place //= FANOUT
    return before, after


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``block`` and whether it is a whole tree; ``nodes`` has tree, place (from 0), size (of the tree) and node."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("whole", F.col("size") <= BLOCK)


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of each superblock, as the nodes of the next step."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first = rows.iloc[0]
        top = _levels(rows["node"].tolist(), first["whole"])[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-first["size"] // BLOCK)], "node": [top]})

    return (_in_blocks(nodes).select("tree", "place", "size", "node", "block", "whole").groupBy("tree", "block")
            .applyInPandas(reduce, "tree long, place long, size long, node string"))


def _outer_nodes(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Each node's siblings up to the root, from those that the superblocks' tops have (``outer``: tree, block, before, after)."""

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels, out = _levels(rows["node"].tolist(), rows["whole"].iloc[0]), []
        for i in range(len(rows)):
            before, after = _siblings(levels, i)
            out.append((before + list(above["before"].iloc[0]), after + list(above["after"].iloc[0])))
        return pd.DataFrame({"tree": rows["tree"], "block": rows["place"], "before": [b for b, _ in out], "after": [a for _, a in out]})

    return (_in_blocks(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(join, f"tree long, block long, {_OUTER}"))


def _climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every step, and the root of each tree (tree, node)."""
    steps = [nodes]
    while (steps[-1].agg(F.max("size")).first()[0] or 1) > 1:
        steps.append(written(_tops(steps[-1]), "tops"))
    return steps, steps[-1].select("tree", "node")


def proofs(rows: DataFrame, id_column: str = "doc_id", source_column: str = "source", leaf_column: str = "leaf",
           found_column: str = "found") -> DataFrame:
    """Build the tree over ``leaf`` and check ``found``, the leaf of the same row as it is now.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (its source's
    root), ``root``, ``proof_sha256`` (a digest of all siblings on the way up),
    ``folded_root`` (what ``found`` and these siblings give) and ``verified``
    (whether that is the root). Sources are ordered by their bytes, a null one
    first. Rows with a null id come first in their source, and rows with equal ids
    are ordered by their leaves. An empty table has no rows and no root. Other
    columns are not read.
    """
    leaves = rows.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(leaf_column).alias("node"), F.col(found_column).alias("found"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "id", "node", "found")]
    placed = written(global_row_number(leaves, order, rn="place", total=None), "leaves")
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = written(global_row_number(sources, [F.col("source").asc_nulls_first()], rn="tree", total="trees"), "trees")
    joined = (placed.join(trees.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("tree", (F.col("place") - F.col("first")).alias("place"), "size", "node", "found", "id"))
    leaves = written(joined, "leaves")

    steps, subroots = _climbed(leaves.select("tree", "place", "size", "node"))
    above = subroots.join(trees, "tree").select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.col("trees").alias("size"), "node")
    upper, roots = _climbed(written(above, "subroots"))
    root = (roots.first() or [None, None])[1]

    # Down from the root to the subroots, whose places are the sources' trees, and on to the superblocks of the rows.
    none = F.array().cast("array<string>")
    outer = roots.select("tree", F.lit(0).cast("long").alias("block"), none.alias("before"), none.alias("after"))
    for nodes in reversed(upper[:-1]):
        outer = written(_outer_nodes(nodes, outer), "outer")
    outer = outer.select((F.col("block") + 1).alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after")
    for nodes in reversed(steps[1:-1]):
        outer = written(_outer_nodes(nodes, outer), "outer")
    outer = outer.join(subroots.withColumnRenamed("node", "subroot"), "tree")

    def fold(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels, far = _levels(rows["node"].tolist(), rows["whole"].iloc[0]), above.iloc[0]
        digests, folded = [], []
        for i, node in enumerate(rows["found"]):
            before, after = _siblings(levels, i)
            runs = list(zip(before + list(far["before"]), after + list(far["after"])))
            digests.append(digest(*(side for run in runs for side in run)))
            for left, right in runs:
                node = digest(left, node, right)
            folded.append(node)
        return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": far["subroot"], "proof_sha256": digests, "folded_root": folded})

    kind = leaves.schema["id"].dataType.simpleString()
    checked = (_in_blocks(leaves).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
               .applyInPandas(fold, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"))
    return checked.select(F.col("id").alias(id_column), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.lit(root)).alias("verified"))
