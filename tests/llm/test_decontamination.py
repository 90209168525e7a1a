"""Benchmark windows found in documents, against a word-by-word search."""

from __future__ import annotations

import random
import re

from shoplens.llm import decontamination
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text: str | None, items: list[tuple[int, str | None]], n: int) -> tuple[int, int, list[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        w = plain_words(item_text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            window = w[i:i + n]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    items = list(enumerate(random_texts(12, 5, words=(1, 30)) + [None, "", "école É", "the the the"]))
    items += [(3, items[4][1]), (99, items[5][1])]
    texts = random_texts(50, 5) + ODD_TEXTS + ["the the the the", "x école É y"]
    for i in range(0, 40, 2):  # passages of items inside documents, whole and in part
        words = (items[rng.randrange(12)][1] or "").split()
        texts[i] = f"{texts[i]} {' '.join(words[rng.randint(0, 3):])}, {texts[i + 1]}"
    texts += texts[:5]
    frame = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, frame).collect()}
    assert rows == {i: plain_search(t, items, 10) for i, t in enumerate(texts)}
    assert any(r[1] for r in rows.values())

    kept = decontamination.without_contaminated(docs, frame)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r[1]}


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.contamination(docs.filter("false"), items).count() == 0
    row = decontamination.contamination(docs, items.filter("false")).first()
    assert (row.n_words, row.n_hit, row.n_items, row["items"]) == (2, 0, 0, [])
