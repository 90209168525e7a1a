"""Made-up rows for the tests: random words with copies, shared lines and odd values."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "\n\n", "ÉCOLE école", "x" * 5000, "word " * 3000, "Straße ＡＢＣ 漢字 😀\r\n", "a\x0bb\x0cc\x85d"]


def random_texts(n: int, seed: int, vocabulary: int = 60, words: tuple[int, int] = (0, 60)) -> list[str]:
    rng = random.Random(seed)
    vocab = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(vocabulary)]
    return [" ".join(rng.choice([w, w.capitalize(), w + ".", w + "\n"]) for w in rng.choices(vocab, k=rng.randint(*words)))
            for _ in range(n)]


def documents(spark, texts: list[str | None], first_id: int = 0):
    """Rows with extra columns whose names are also used inside the library."""
    rows = [(first_id + i, t, f"s{i % 3}" if i % 7 else None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, word string").repartition(4)
