"""Exact counts against a plain count, levels read from the filter, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shoplens.llm import ngrams
from shoplens.sources.marks import names_below
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def plain_tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_scores_against_plain_counts(spark):
    texts = random_texts(200, 3) + ODD_TEXTS
    train, counts = texts[:150] + ODD_TEXTS[3:], Counter()
    for text in train:
        counts.update(plain_tokens(text))
    model = ngrams.fit_ngrams(documents(spark, train))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    for options in ({}, {"max_filter_bytes": 500, "frequent_words": 5}):  # several parts, and most words joined
        rows = ngrams.score_ngrams(documents(spark, texts), model, **options).collect()
        assert len(rows) == len(texts)
        for r in rows:
            tokens = plain_tokens(texts[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
            base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
        scores = {r.doc_id: r.score for r in rows}
        first = scores if not options else first
        assert all(math.isclose(scores[i], first[i], rel_tol=1e-9) for i in scores)


def test_levels_are_read_back():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 52, 20_000).astype(np.uint64)  # all in the first slot
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10 ** 9)
    data = ngrams._slot_filter({1: (keys[:10_000], counts[:10_000])})
    levels = ngrams.FilterPart(0, np.array([0, len(data)]), data).levels(keys)
    true = np.searchsorted(ngrams.LEVELS, counts, side="right")
    assert (levels[:10_000] >= true[:10_000]).all() and (levels[:10_000] > true[:10_000]).mean() < 0.03
    assert (levels[10_000:] > 0).mean() < 0.03


def test_word_order_matters_on_held_out_texts(spark):
    rng = random.Random(8)
    following = {w: rng.sample(range(300), 3) for w in range(300)}
    texts = []
    for _ in range(400):
        word, words = rng.randrange(300), []
        for _ in range(40):
            words.append(f"w{word}")
            word = rng.choice(following[word])
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    rows = ngrams.score_ngrams(docs.filter("doc_id < 50"), ngrams.fit_ngrams(docs.filter("doc_id >= 50"))).collect()
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    rows = ngrams.score_ngrams(docs, ngrams.fit_ngrams(docs.filter("false"))).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score) for r in rows) == [(1, 0, 0.0), (3, 0, 0.0)]
    assert ngrams.score_ngrams(docs.filter("false"), ngrams.fit_ngrams(docs)).count() == 0


def test_parts_of_the_filter_leave_one_folder(spark):
    docs = documents(spark, random_texts(300, 8, vocabulary=3000, words=(50, 100)))
    model, root = ngrams.fit_ngrams(docs), spark.sparkContext.getCheckpointDir()
    folders = lambda: {f for f in names_below(spark, root) if f.startswith("shoplens-scores-")}
    before, found = folders(), []
    for size in (96 << 20, 20_000):
        found.append(sorted((r.doc_id, round(r.score, 6)) for r in ngrams.score_ngrams(docs, model, max_filter_bytes=size).collect()))
        assert len(folders() - before) == len(found)
    assert found[0] == found[1]
