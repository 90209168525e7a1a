"""Mined negatives against a plain search over all rows, and Strassen's recursion against the plain product."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_vectors(n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres, rows = rng.normal(size=(4, 6)), []
    for i in range(n):
        label = int(rng.integers(0, 4))
        rows.append((i, [float(x) for x in np.round(centres[label] * 0.4 + rng.normal(size=6), 1)], label, "x"))
    return rows + [(n + i, *rows[i][1:]) for i in range(0, 40, 3)]  # ties


ODD = [(None, [1.0] * 6, 1, "x"), (9001, None, 1, "x"), (9050, [1.0, None, 1.0], 1, "x"), (9100, [float("nan")] * 6, 1, "x"),
       (9150, [float("inf")] * 6, 1, "x"), (9200, [1.0] * 6, None, "x"), (9250, [0.0] * 6, 2, "x"), (9300, [2.0, 1.0], 2, "x"), (9350, [], 3, "x"), (9400, [1.5] * 6, 77, "x")]


def plain_search(rows: list[tuple], step: int) -> set[tuple]:
    fit = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (6 - len(v)), y) for i, v, y, _ in rows
           if i is not None and y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, v, y in fit:
        if i % step:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in fit if j != i)
        for p, j, _ in [r for r in near if r[2] == y][:5]:
            window = [(k, n) for n, k, z in near if z != y and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(i, j, rank, k, -p, -n) for rank, (k, n) in enumerate(window, 1)}
    return out


def test_matches_plain_search(spark):
    rows = made_vectors(900, 3) + ODD
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain_search(rows, 10)
    assert len(want) > 500
    for batch in (1 << 15, 30):
        found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, max_anchors=batch)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_without_rows_or_anchors_and_with_huge_values(spark):
    vectors = spark.createDataFrame(made_vectors(50, 1), SCHEMA)
    assert hard_negatives(vectors.filter("false"), F.lit(True)).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives(vectors.withColumn("embedding", F.array(F.lit(1e12))), F.lit(True))


def test_strassen():
    rng = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (65, 64, 77), (200, 131, 333), (0, 64, 5), (50, 0, 50)):
        a, b = rng.integers(-(1 << 24), 1 << 24, (n, k)), rng.integers(-(1 << 24), 1 << 24, (k, m))
        assert (strassen(a, b) == a @ b).all()
