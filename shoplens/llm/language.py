"""Language identification with a string kernel.

Two texts are as similar as the runs of one to three characters that both hold
(a blended-spectrum presence kernel, scaled by the number of runs in each). A few
texts of every language are the landmarks of a Nyström approximation; one
ridge regression per language against the rest is fitted to the similarities
with them. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shoplens.llm.storage import written

UNKNOWN = "und"
OWN, SYMBOLS = 96, 128  # characters with a symbol of their own; the others share the rest
_ROWS, _CHARS = 128, 1 << 20  # texts in a matrix product, characters looked at together


def _symbol_table(texts: list[str]) -> np.ndarray:
    """The symbol of every code point: the most frequent characters have their own."""
    table = (OWN + np.arange(0x110000) % (SYMBOLS - OWN)).astype(np.int32)
    for i, (char, _) in enumerate(sorted(Counter("".join(texts).lower()).items(), key=lambda x: (-x[1], x[0]))[:OWN]):
        table[ord(char)] = i
    return table


def _runs(text: str, symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the runs of one, two and three characters of a text."""
    text = text.lower()
    for at in range(0, len(text), _CHARS):
        one = symbols[np.frombuffer(text[at:at + _CHARS + 2].encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        two = one[:-1] * SYMBOLS + one[1:]
        yield one
        yield SYMBOLS + two
        yield SYMBOLS + SYMBOLS ** 2 + two[:-1] * SYMBOLS + one[2:]


@dataclass
class Landmarks:
    """What a text is compared with: ``columns`` maps a run's number to its column in ``held``."""

    symbols: np.ndarray
    columns: np.ndarray
    held: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Landmarks":
        symbols = _symbol_table(texts)
        runs = [np.unique(np.concatenate([np.zeros(0, np.int32), *_runs(t, symbols)])) for t in texts]
        seen = np.unique(np.concatenate(runs))
        columns = np.full(SYMBOLS + SYMBOLS ** 2 + SYMBOLS ** 3, len(seen), dtype=np.int32)
        columns[seen] = np.arange(len(seen))
        held = np.zeros((len(texts), len(seen)), dtype=np.float32)
        for row, run in zip(held, runs):
            row[columns[run]] = 1 / np.sqrt(max(1, len(run)))
        return cls(symbols, columns, held)

    def similarities(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per landmark."""
        present = np.zeros((len(texts), self.held.shape[1] + 1), dtype=np.float32)
        for row, text in zip(present, texts):
            for runs in _runs(text, self.symbols):
                row[self.columns[runs]] = 1
        present = present[:, :-1]
        scale = 1 / np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
        return (present @ self.held.T) * scale


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: Landmarks | None
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if self.languages and t and any(map(str.isalpha, t))]
        for at in range(0, len(known), _ROWS):
            some = known[at:at + _ROWS]
            margins = self.landmarks.similarities([texts[i] for i in some]) @ self.weights
            for i, best, margin in zip(some, margins.argmax(axis=1), margins.max(axis=1)):
                names[i], scores[i] = self.languages[best], float(np.clip((margin + 1) / 2, 0, 1))
        return names, scores


def _normal_equations(sample: DataFrame, landmarks: Landmarks, languages: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over all texts of similarities times similarities, and times +1 or -1 per language."""
    sent, m = sample.sparkSession.sparkContext.broadcast((landmarks, languages)), len(landmarks.held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, names = sent.value
        total, count = np.zeros((m, m + len(names))), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                near = marks.similarities(part.column(0).to_pylist()).astype(np.float64)
                signs = np.where(np.array(part.column(1).to_pylist())[:, None] == np.array(names)[None, :], 1.0, -1.0)
                total += near.T @ np.hstack([near, signs])
                count += part.num_rows
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([count], pa.int64())], ["sums", "n"])

    sums, n = np.zeros((m, m + len(languages))), 0
    for row in sample.select("text", "lang").mapInArrow(run, "sums binary, n long").toLocalIterator():
        sums += np.frombuffer(bytes(row.sums)).reshape(sums.shape)
        n += row.n
    return sums[:, :m], sums[:, m:], n


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", max_texts: int = 20_000,
                  landmarks_per_language: int = 50, ridge: float = 1e-4) -> LanguageModel:
    """Fit the model to texts with known languages.

    About ``max_texts`` texts are used, an equal number of each language or all
    where it has fewer, chosen by a hash of the text; ``landmarks_per_language`` of
    each language are landmarks. Copies of a text count once, for the language that
    most of them carry (of several the first by name). Rows without a language or a
    letter don't count. Without any row every text is of unknown language.
    """
    known = (docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
             .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text")))
    sizes = written(known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("size")), "language-sizes")
    share = F.lit(max_texts / max(1, sizes.count())) / F.col("size")
    drawn = known.join(sizes, F.col("lang") == F.col("of")).filter(F.abs(F.col("draw") / F.lit(2.0 ** 63)) <= share)
    copies = drawn.groupBy("draw", "lang").agg(F.count("*").alias("copies"), F.min("text").alias("text"))
    most = Window.partitionBy("draw").orderBy(F.desc("copies"), "lang")
    sample = written(copies.withColumn("n", F.row_number().over(most)).filter("n = 1").select("text", "lang", "draw"), "language-sample")
    first = Window.partitionBy("lang").orderBy("draw")
    chosen = sample.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= landmarks_per_language).orderBy("lang", "n").collect()
    if not chosen:
        return LanguageModel([], None, np.zeros((0, 0)))
    languages = sorted({r.lang for r in chosen})
    landmarks = Landmarks.of([r.text for r in chosen])
    square, aim, n = _normal_equations(sample, landmarks, languages)
    among = landmarks.held.astype(np.float64) @ landmarks.held.T.astype(np.float64)
    weights = np.linalg.lstsq(square + ridge * n * among + 1e-9 * n * np.eye(len(among)), aim, rcond=None)[0]
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    Null texts and texts without a letter are ``und`` with score 0. Of languages
    that fit equally well the first by name is taken. Columns of
    these names are replaced, all others kept.
    """
    sent, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("lang_pred", "score")
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 8 * _ROWS):
                part = batch.slice(at, 8 * _ROWS)
                names, scores = sent.value.predict(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
