"""Held-out accuracy on made-up documents, and which sentences are blamed."""

from __future__ import annotations

import random

from shoplens.llm import toxicity
from tests.llm.texts import ODD_TEXTS, documents

INSULTS = ["blorg", "snarfing", "snarfed", "quopish"]  # made up, so that only the labels say what is toxic


def made_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(300)]
    texts, labels = [], []
    for _ in range(n):
        lines = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 12))] for _ in range(rng.randint(1, 12))]
        toxic = rng.random() < 0.25
        if toxic:
            rng.choice(lines).insert(0, rng.choice(INSULTS).capitalize())
        texts.append(". ".join(" ".join(line) for line in lines))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_accuracy_and_blame(spark):
    texts, labels = made_texts(1200, 2)
    docs = documents(spark, texts + ODD_TEXTS).withColumnRenamed("word", "score")
    examples = spark.createDataFrame([(i, y, "x") for i, y in enumerate(labels) if i >= 300] + [(300, None, "x"), (None, 1, "x")],
                                     "doc_id long, toxic int, text string")
    model = toxicity.fit_toxicity(docs, examples)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == [*[c for c in docs.columns if c != "score"], "score", "offending"]
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert sum((rows[i].score >= 0.5) == labels[i] for i in range(300)) >= 294
    assert all(rows[i].score < 0.5 for i in range(len(texts), len(rows)))
    blamed = [s.sentence for i in range(300) if labels[i] for s in rows[i].offending]
    assert sum(any(w in s.lower() for w in INSULTS) for s in blamed) >= 0.95 * len(blamed) > 0


def test_harmless_words_do_not_hide_a_toxic_one(spark):
    texts, labels = made_texts(900, 5)
    model = toxicity.fit_toxicity(documents(spark, texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    harmless = " ".join(w for text, toxic in zip(texts, labels) if not toxic for w in text.replace(".", "").split())
    assert toxicity.noisy_or(model.sentence_scores(harmless + " blorg " + harmless, {})) >= 0.5
    assert min(model.weights.values()) >= 0


def test_noisy_or():
    assert toxicity.noisy_or([0.5, 0.5]) == 0.75 and toxicity.noisy_or([1.0, 0.0]) == 1.0


def test_without_examples(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.filter("false"), model).count() == 0


def test_length_alone_is_not_toxic(spark):
    texts, labels = made_texts(900, 6)
    model = toxicity.fit_toxicity(documents(spark, texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"))
    harmless = "\n".join(text for text, toxic in zip(texts, labels) if not toxic)
    long = {"neutral": "the cat sat.\n" * 100_000, "joined": harmless, "hidden": harmless + "\nyou blorg.\n" + harmless}
    scores = {name: model.document_score(model.sentence_scores(text, {})) for name, text in long.items()}
    assert scores["neutral"] < 0.05 and scores["joined"] < 0.5 <= scores["hidden"]
    kept = toxicity.without_toxic(documents(spark, list(long.values())), model).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]
