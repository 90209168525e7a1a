"""Held-out accuracy on made-up languages, and similarities against sets of character runs."""

from __future__ import annotations

import random

import numpy as np

from shoplens.llm import language
from tests.llm.texts import ODD_TEXTS

SYLLABLES = {"aa": "ka lo mi ta nu ri".split(), "bb": "sch ung ein ß ö er".split(), "cc": "да не ко то ми ра".split()}


def made_texts(n: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        lang = rng.choice(list(SYLLABLES))
        rows.append((" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(2, 40))), lang))
    return rows


def test_held_out_accuracy(spark):
    rows = made_texts(600, 3)
    schema = "text string, lang string, score string"
    odd = [(None, "aa", "x"), ("", "bb", "x"), ("kalomi", None, "x"), ("12 34", "aa", "x")]
    model = language.fit_languages(spark.createDataFrame([(*r, "x") for r in rows[200:]] + odd, schema))
    assert model.languages == ["aa", "bb", "cc"]
    test = spark.createDataFrame([(*r, "x") for r in rows[:200]] + [(t, None, "x") for t in [*ODD_TEXTS, "1 + 1 = 2"]], schema)
    found = language.predict_languages(test, model)
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    found = found.collect()
    assert len(found) == 201 + len(ODD_TEXTS)
    assert sum(r.lang == r.lang_pred for r in found if r.lang) >= 198
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_similarity_counts_shared_runs():
    texts = [t for t, _ in made_texts(6, 1)]
    landmarks = language.Landmarks.of(texts)
    runs = [{t[i:i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in texts]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in runs] for a in runs]
    assert np.allclose(landmarks.similarities(texts), expected, atol=1e-5)


def test_without_known_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language.fit_languages(empty)
    assert [tuple(r) for r in language.predict_languages(spark.createDataFrame([("abc",)], "text string"), model).collect()] == [("abc", "und", 0.0)]
    assert language.predict_languages(empty, model).count() == 0


def test_rare_languages_are_learnt_and_number_signs_are_no_letters(spark):
    rows = [r for r in made_texts(1500, 4) if r[1] != "cc"] + [r for r in made_texts(40, 5) if r[1] == "cc"][:2]
    # A text that most rows call "bb", so one wrong label doesn't count.
    rows += [("schung einß", "aa")] + [("schung einß", "bb")] * 2
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_texts=300)
    assert model.languages == ["aa", "bb", "cc"]
    names, scores = model.predict(["½ ②", "①", "да не кото мира", "schung einß"])
    assert names == ["und", "und", "cc", "bb"] and scores[:2] == [0.0, 0.0]
