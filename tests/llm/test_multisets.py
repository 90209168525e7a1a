"""Fingerprints of made-up texts: equal for reordered paragraphs, kept up to date by adding and removing, likeness near the exact one."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import multisets as m
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def prints(spark, texts):
    rows = m.with_fingerprints(documents(spark, texts)).select("doc_id", "sums", m.as_text("sums").alias("print")).collect()
    assert len(rows) == len(texts)
    return [r.print for r in sorted(rows)]


def plain_likeness(a: str, b: str) -> float:
    counts = []
    for text in (a, b):
        counts.append(Counter())
        for p in text.split("\n"):
            words = p.split()
            counts[-1].update([p, *zip(words, words[1:])])
    together = sum(n * counts[1][k] for k, n in counts[0].items())
    return 2 * together / sum(n * n for c in counts for n in c.values())


def test_equal_for_the_same_paragraphs_only(spark):
    texts = ["one two\nthree\nfour five", "four five\none two\nthree", "one two three\nfour five", "one two\nthree", "one two\nthree\nthree", "one  two\nthree"]
    found = prints(spark, texts + ODD_TEXTS)
    assert found[0] == found[1] and len(set(found[1:6])) == 5
    assert found[6] == found[7]  # null and empty
    assert len(set(found[7:])) == len(ODD_TEXTS) - 1


def test_paragraphs_are_added_and_removed(spark):
    texts = documents(spark, ["a b\nc d e", "f g", "a b\nf g\nc d e"])
    r = m.with_fingerprints(texts).groupBy().pivot("doc_id", [0, 1, 2]).agg(F.first("sums")).toDF("a", "b", "both")
    assert r.select((m.added("a", "b") == F.col("both")) & (m.removed("both", "b") == F.col("a"))).first()[0]
    assert r.select(m.added(m.removed("a", "both"), "b") == m.removed("a", "a")).first()[0]  # also below zero on the way


def test_likeness(spark):
    rng, texts = random.Random(4), [t + " end" for t in random_texts(60, 9, vocabulary=2000, words=(200, 400))]
    pairs = []
    for a, b in zip(texts, texts[1:]):
        cut = rng.randint(0, len(a))
        pairs.append((a, a[:cut] + b[cut:]))
    pairs += [(t, t) for t in ("", "one", "same words " * 50)] + [("one", "other")]
    sides = [m.with_fingerprints(documents(spark, list(side))).select("doc_id", F.col("sums").alias(name)) for side, name in zip(zip(*pairs), "ab")]
    found = {r.doc_id: r.near for r in sides[0].join(sides[1], "doc_id").select("doc_id", m.likeness("a", "b").alias("near")).collect()}
    gaps = [abs(found[i] - plain_likeness(a, b)) for i, (a, b) in enumerate(pairs)]
    assert max(gaps) < 0.4 and sum(gaps) / len(gaps) < 0.08
    assert [found[i] for i, (a, b) in enumerate(pairs) if a == b] == [1.0] * sum(a == b for a, b in pairs)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["a", "b"])
    assert m.with_fingerprints(docs.filter("false")).count() == 0
    twice = docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long"))
    assert m.with_fingerprints(twice).select("doc_id", m.as_text("sums").alias("p")).groupBy("p").count().filter("count = 2").count() == 2
