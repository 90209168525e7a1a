"""Links and groups of embeddings against all pairs compared one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.llm import embeddings


def made_vectors(dim: int = 32) -> list[list[float | None] | None]:
    """Made-up vectors: random ones, copies at all distances around the threshold, a crowd, and odd values."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, dim))
    near = [v + rng.normal(size=dim) * s for v in base[:60] for s in (0.05, 0.15, 0.25, 0.4)]
    crowd = base[70] + rng.normal(size=(80, dim)) * 0.03
    rows = [*base, *near, *crowd, base[0], base[0], 3 * base[1], -base[2], np.zeros(dim)]
    odd = [None, [], [None] + [1.0] * (dim - 1), [math.nan] + [1.0] * (dim - 1), [math.inf] + [1.0] * (dim - 1), [1.0, 2.0], [2.0, 4.0]]
    return [[float(np.float32(x)) for x in v] for v in rows] + odd


def all_pairs(vectors, threshold=0.95):
    fit = [i for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, root = {i: set() for i in range(len(vectors))}, list(range(len(vectors)))
    for i in fit:
        for j in fit:
            if i < j and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i]), np.array(vectors[j])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
    return links, root


@pytest.mark.parametrize("block", [2048, 16])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "_BLOCK", block)  # small blocks cut the crowd's cells
    vectors = made_vectors()
    frame = spark.createDataFrame([(i, v, i, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, node int, cells string")
    rows = {r.vec_id: r for r in embeddings.embedding_groups(frame, recall=0.9999).collect()}
    links, root = all_pairs(vectors)
    assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r.component_id for i, r in rows.items()} == dict(enumerate(root))
    assert all(r.kept == (i == root[i]) for i, r in rows.items())


def test_empty_table_and_null_ids(spark):
    frame = spark.createDataFrame([(None, [1.0, 0.0]), (None, [1.0, 0.0]), (None, None)], "vec_id long, embedding array<double>")
    assert embeddings.embedding_groups(frame.filter("false")).count() == 0
    assert sorted(r.n_links for r in embeddings.embedding_groups(frame).collect()) == [0, 1, 1]
