"""Roots and proofs against a plain tree in memory."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplens.llm.merkle import digest, leaf_digest, proofs


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in levels[:-1]:
        start = place // 16 * 16
        out.append((level[start:place], level[place + 1:start + 16]))
        place //= 16
    return out


def plain_proofs(rows: list[tuple]) -> dict[int, tuple]:
    sources: dict = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sources[s]]) for s in ordered}
    top, out = plain_tree([trees[s][-1][0] for s in ordered]), {}
    for at, s in enumerate(ordered):
        for i, (doc_id, _, leaf, found) in enumerate(sources[s]):
            path = plain_path(trees[s], i) + plain_path(top, at)
            folded = found
            for before, after in path:
                folded = digest(*before, folded, *after)
            siblings = digest(*(x for before, after in path for x in before + after))
            out[doc_id] = (leaf, trees[s][-1][0], top[-1][0], siblings, folded, folded == top[-1][0])
    return out


def made_rows(sizes: dict, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for source, size in sizes.items():
        for _ in range(size):
            leaf = digest(str(rng.random()))
            rows.append((3 * len(rows) + rng.randint(0, 2), source, leaf, leaf if rng.random() < 0.8 else digest("changed")))
    return rows


def check(spark, rows: list[tuple]) -> None:
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").withColumn("tree", F.lit("clash")).repartition(6)
    found = proofs(table)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = found.collect()
    assert len(got) == len(rows) and {r[0]: tuple(r)[1:] for r in got} == plain_proofs(rows)


def test_sources_of_many_sizes(spark):
    # One source needs several superblocks, with a last one of a single row; others are around a run's length.
    check(spark, made_rows({"big": 3 * 4096 + 1, None: 17, "": 16, "é": 1, "z": 2, "Z": 257, **{f"s{i}": 1 for i in range(30)}}, 1))


def test_single_row_and_empty_table(spark):
    check(spark, made_rows({"only": 1}, 2))
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, found string")
    assert proofs(empty).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a", digest("1"), digest("1")), (5, "a", digest("2"), digest("2")), (5, "a", digest("2"), digest("2")), (5, None, digest("3"), digest("x"))]
    got = proofs(spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string")).collect()
    assert sorted(r.verified for r in got) == [False, True, True, True] and len({r.root for r in got}) == 1


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(leaf_digest("a", "b", "c", "d")).first()[0] == digest("1:7-3:é:0:")
