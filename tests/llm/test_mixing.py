"""Targets against a step-by-step share-out, and the words that the mix takes."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import mixing
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def plain_targets(sizes: dict[str | None, int], most: float = 3.0) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        above = {s for s in names if share[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return share
        full |= above


def test_targets_are_shared_out(spark):
    for sizes in ({"a": 1000, "b": 3, "B": 1, None: 50, "é": 10, "z": 200}, {"a": 5}, {"a": 0, "b": 0}, {"a": 1, "b": 10**9}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(mixing.source_weights(frame)).collect()}
        expected = plain_targets(sizes)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) <= 1e-6 * max(1, expected[s]) for s in found)


def test_plan_and_mix(spark):
    texts = random_texts(3000, 4, words=(5, 15)) + ODD_TEXTS
    docs = documents(spark, texts)
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(texts)
    assert {r.doc_id: r["size"] for r in plan} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    taken, target, variance = Counter(), {}, Counter()
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        part = r.target / r.source_size % 1
        variance[r.source] += r["size"] ** 2 * part * (1 - part)
    assert all(abs(taken[s] - target[s]) <= 4 * variance[s] ** 0.5 + 1e-6 for s in target)
    assert sorted(plan) == sorted(mixing.mixing_plan(docs.repartition(3)).collect())

    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_empty_table_and_null_columns(spark):
    docs = documents(spark, ["a b", None])
    assert mixing.mix_sources(docs.filter("false")).count() == 0
    nulls = docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("source"), "text")
    assert [r.copies for r in mixing.mixing_plan(nulls).collect()] == [1, 1]
