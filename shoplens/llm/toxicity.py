"""Toxicity of documents and of their sentences, learnt from labels of whole documents.

A document is a bag of sentences. Each sentence has a probability from the words
in it; the document's is their noisy-or, 1 - (1 - p1)(1 - p2)..., so that one
toxic sentence is enough. Fitting the noisy-or to the documents' labels teaches
the sentence model which sentences they are for, and these can then be shown.
A document of harmless sentences has a small probability of its own, once, however
long it is: only what toxic words add to a sentence counts, and only from ``HEARD`` up.

Words count as a whole and by how they begin, which covers inflected and
compound forms. They can only add to a sentence's probability: a toxic word stays
one however many harmless words stand around it. The labelled documents used are bounded in number; each step of
the fit is a Spark job over them that returns one gradient per task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from shoplens.llm.storage import written

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
ONSETS = (4, 5)
HEARD = 0.1  # sentences with a lower probability add nothing to their document's
_REMEMBERED = 200_000  # words whose weight a task keeps at hand


def sentences(text: str | None) -> list[str]:
    """The sentences of a text that hold words; the whole text if none does."""
    return [s for s in SENTENCE_END.split(text or "") if WORD.search(s)] or [text or ""]


def terms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in ONSETS if len(word) > n)]


def _sigmoid(z: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def document_score(self, scores: list[float]) -> float:
        """The noisy-or of the document's own small probability and what its sentences add to that."""
        own = _sigmoid(self.bias)
        return noisy_or([own, *((p - own) / (1 - own) for p in scores if p >= max(HEARD, own))])

    def sentence_scores(self, text: str | None, known: dict[str, float]) -> list[float]:
        """The probability of each of ``sentences(text)``; ``known`` keeps the weights of words met before."""
        scores = []
        for sentence in sentences(text):
            z = self.bias
            for word in set(WORD.findall(sentence.lower())):
                weight = known.get(word)
                if weight is None:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    weight = known[word] = sum(self.weights.get(t, 0.0) for t in terms(word))
                z += weight
            scores.append(_sigmoid(z))
        return scores


def noisy_or(scores: list[float]) -> float:
    return 1 - math.prod(1 - p for p in scores)


def _vocabulary(bags: DataFrame, min_documents: int, max_terms: int) -> list[str]:
    """The terms that are more frequent in toxic documents than in others, the most telling by the chi-squared statistic."""
    counts = bags.groupBy("toxic").count().collect()
    n = {r.toxic: r["count"] for r in counts}
    if not n.get(0) or not n.get(1):
        return []
    found = (bags.select("toxic", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("pos"), F.count("*").alias("n")).filter(F.col("n") >= min_documents))
    share = F.col("n") / (n[0] + n[1])
    gap = F.col("pos") / n[1] - (F.col("n") - F.col("pos")) / n[0]
    chi = gap * gap / F.greatest(share * (1 - share), F.lit(1e-9))
    return [r.term for r in found.filter(gap > 0).orderBy(chi.desc(), "term").limit(max_terms).select("term").collect()]


def _bags(texts: DataFrame) -> DataFrame:
    """(toxic, terms, lengths): the terms of a document's sentences one after the other, and how many each has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_terms, lengths = [], []
            for text in batch.column(1):
                split = [[t for w in sorted(set(WORD.findall(s.lower()))) for t in terms(w)] for s in sentences(text.as_py())]
                all_terms.append([t for s in split for t in s])
                lengths.append([len(s) for s in split])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_terms, pa.list_(pa.string())), pa.array(lengths, pa.list_(pa.int32()))],
                                             ["toxic", "terms", "lengths"])

    return texts.select("toxic", "text").mapInArrow(run, "toxic int, terms array<string>, lengths array<int>")


def _numbered(bags: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Terms as places in the vocabulary, of the sentences that hold any, and a sentence without; each also has the place after the last, for the bias."""
    place = bags.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, last = place.value, len(place.value)
        for batch in batches:
            ids, lengths = [], []
            for named, sizes in zip(batch.column(1), batch.column(2)):
                named, at, row, kept = named.as_py(), 0, [last], [1]
                for size in sizes.as_py():
                    some = [find[t] for t in named[at:at + size] if t in find]
                    at += size
                    if some:
                        row += [*some, last]
                        kept.append(len(some) + 1)
                ids.append(row)
                lengths.append(kept)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(lengths, pa.list_(pa.int32()))],
                                             ["toxic", "terms", "lengths"])

    return bags.mapInArrow(run, "toxic int, terms array<int>, lengths array<int>")


def _gradient(bags: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Gradient of the documents' log-likelihood, added up over all tasks."""
    sent = bags.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, total = sent.value, np.zeros(len(sent.value))
        for batch in batches:
            if not batch.num_rows:
                continue
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            ids, lengths = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            per_document = np.diff(batch.column(2).offsets.to_numpy())
            p = 1 / (1 + np.exp(-np.add.reduceat(w[ids], np.cumsum(lengths) - lengths)))
            own = 1 / (1 + np.exp(-w[-1]))  # counts once, so it is taken out of every sentence with terms
            logs = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), np.cumsum(per_document) - per_document)
            clean = np.exp(np.minimum(0.0, logs - (per_document - 1) * np.log1p(-own)))
            pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-12), -1.0)
            total += np.bincount(ids, np.repeat(np.repeat(pull, per_document) * p, lengths), len(w))
            total[-1] -= (pull * (per_document - 1)).sum() * own
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["gradient"])

    rows = bags.mapInArrow(run, "gradient array<double>").toLocalIterator()
    out = sum((np.array(r.gradient) for r in rows), np.zeros(len(weights)))
    sent.destroy()
    return out


def fit_toxicity(docs: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_examples: int = 20_000, max_terms: int = 20_000, min_documents: int = 4,
                 steps: int = 40, rate: float = 0.4) -> ToxicityModel:
    """Fit the model to ``examples`` (id, label 0 or 1) of documents.

    At most ``max_examples`` labelled rows are used, chosen by a hash of their
    ids, and of their terms the ``max_terms`` that tell most. Null labels and
    ids don't count; a document labelled both ways is toxic. Without examples of
    both labels nothing is toxic.
    """
    chosen = (examples.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(written(chosen, "examples")), "id")
    bags = written(_bags(texts), "bags")
    vocabulary = _vocabulary(bags, min_documents, max_terms)
    if not vocabulary:
        return ToxicityModel({}, -10.0)
    numbered = written(_numbered(bags, vocabulary).coalesce(8), "numbered")
    count = numbered.count()
    weights, mean, spread = np.zeros(len(vocabulary) + 1), 0.0, 0.0
    weights[-1] = -5.0
    for step in range(1, steps + 1):  # Adam
        slope = _gradient(numbered, weights) / count - 1e-6 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return ToxicityModel({t: float(w) for t, w in zip(vocabulary, weights)}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending`` to every row: the sentences with a probability of 0.5 or more.

    ``offending`` holds ``sentence`` and ``score``, in the order of the text. Null
    and empty texts are one sentence without words. Columns of these names are
    replaced, all others kept.
    """
    sent, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score", "offending")
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(place):
                text = text.as_py()
                each = sent.value.sentence_scores(text, known)
                scores.append(sent.value.document_score(each))
                offending.append([{"sentence": s.strip(), "score": p} for s, p in zip(sentences(text), each) if p >= 0.5]
                                 if max(each) >= 0.5 else [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(offending, kind)],
                                             [*batch.schema.names, "score", "offending"])

    found = ArrayType(StructType([StructField("sentence", StringType()), StructField("score", DoubleType())]))
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("offending", found)]))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows that score below ``limit``, with their columns as they are. Null and empty texts are scored like others."""
    sent, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            keep = [sent.value.document_score(sent.value.sentence_scores(text.as_py(), known)) < limit for text in batch.column(place)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
