"""Hard negatives: for an anchor and one of its positives, near rows of other labels.

Vectors are scaled to integers, so scores are exact. Anchors are sent to the tasks
in batches of bounded size and meet all rows there, tile by tile: the products of
an anchor tile and a candidate tile come from Strassen's recursion, which needs
seven products of half the size instead of eight. Each task keeps a short heap for
every anchor, first of its best positives and then, once these are known, of the
best rows in each positive's window of scores. Heaps of two tasks merge to one of
the same length, so what is shuffled doesn't grow with a task's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written

TILE, SMALLEST = 1024, 32
_NONE = -np.iinfo(np.int64).max  # below all scores


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact as long as its entries fit; odd sides are filled up with zeros."""
    if min(*a.shape, b.shape[1]) <= SMALLEST:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(m, [(0, side % 2) for side in m.shape]) for m in (a, b))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


@dataclass
class Anchors:
    """A batch of anchors with windows of scores: from each one's label for positives, from others for negatives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray  # the id of each window's positive
    floors: np.ndarray
    ceilings: np.ndarray
    own_label: bool


class Heaps:
    """The best (score, id) of each anchor and window so far."""

    def __init__(self, anchors: int, windows: int, length: int):
        self.scores, self.ids = np.full((anchors, windows, length), _NONE), np.zeros((anchors, windows, length), np.int64)

    def merge(self, part: slice, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in other heaps; of equal scores the smaller id stays."""
        scores, ids = np.hstack([self.scores[part, window], scores]), np.hstack([self.ids[part, window], ids])
        order = np.lexsort((ids, -scores))[:, :self.scores.shape[2]]
        self.scores[part, window], self.ids[part, window] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    sizes, out = np.diff(vectors.offsets.to_numpy()), np.zeros((len(vectors), dim), np.int64)
    out[np.arange(dim) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _meet(a: Anchors, batch: pa.RecordBatch, heaps: Heaps) -> None:
    """Score a tile of rows against all anchors."""
    order = np.argsort(batch.column(0).to_numpy(), kind="stable")
    ids, labels, tile = batch.column(0).to_numpy()[order], batch.column(1).to_numpy()[order], _matrix(batch.column(2), a.vectors.shape[1])[order].T
    for at in range(0, len(a.ids), TILE):
        part, next_best = slice(at, at + TILE), np.arange(min(heaps.scores.shape[2], len(ids)))
        same = a.labels[part, None] == labels
        fit = same & (a.ids[part, None] != ids) if a.own_label else ~same
        scores = np.where(fit, strassen(a.vectors[part], tile), _NONE)
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, 1)
        for window in range(a.positives.shape[1]):  # a window is a run of the sorted scores
            start = (scores > a.ceilings[part, window, None]).sum(axis=1, keepdims=True)
            places = np.minimum(start + next_best, len(ids) - 1)
            found = np.take_along_axis(scores, places, 1)
            inside = (start + next_best < len(ids)) & (found >= a.floors[part, window, None])
            heaps.merge(part, window, np.where(inside, found, _NONE), ids[np.take_along_axis(order, places, 1)])


def _best(rows: DataFrame, anchors: Anchors, keep: int) -> DataFrame:
    """The ``keep`` best rows in each window of each anchor, merged from the heaps of all tasks."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = sent.value
        heaps = Heaps(*a.positives.shape, keep)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                _meet(a, batch.slice(at, TILE), heaps)
        anchor, window, place = np.nonzero(heaps.scores > _NONE)
        columns = a.ids[anchor], a.positives[anchor, window], heaps.ids[anchor, window, place], heaps.scores[anchor, window, place]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "id", "score"])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "anchor_id long, positive_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep))


def _for_positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Anchors that look for rows of their label, with one window over all scores."""
    one = np.ones((len(ids), 1), np.int64)
    return Anchors(ids, labels, vectors, 0 * one, (_NONE + 1) * one, -_NONE * one, own_label=True)


def _for_negatives(anchors: Anchors, found: list, positives: int, low: int, high: int) -> Anchors:
    """Anchors that look for rows of other labels at ``low`` to ``high`` percent of each positive's score."""
    place, shape = {int(x): i for i, x in enumerate(anchors.ids)}, (len(anchors.ids), positives)
    ids, floors, ceilings = np.zeros(shape, np.int64), np.ones(shape, np.int64), np.zeros(shape, np.int64)  # an empty window where no positive is
    for r in found:
        at = place[r.anchor_id], r.rank - 1
        ids[at], floors[at], ceilings[at] = r.id, -(-low * r.score // 100), high * r.score // 100
    return Anchors(anchors.ids, anchors.labels, anchors.vectors, ids, floors, ceilings, own_label=False)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, max_anchors: int = 1 << 15) -> DataFrame:
    """For each anchor and positive the nearest rows of other labels that are not too near.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product. An anchor's positives are the ``positives`` best other rows of its
    label, its negatives for each one the ``negatives`` best rows of other labels
    that score ``low`` to ``high`` percent of the positive. Of equal scores the
    smaller id comes first.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score and negative_score. Rows with a null id, label or vector, or with
    a component that is null or not finite, take no part. Shorter vectors count as
    filled up with zeros. Rows with equal ids are candidates one by one, and one of
    them is the anchor. Scores that could leave 64 bits are an error. Other columns
    are not read. All rows are read twice for every ``max_anchors`` anchors.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    fit = (vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()).filter(finite)
           .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    rows = written(fit, "vectors")
    dim, largest, count = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("is_anchor")).first()
    if (dim or 0) * (largest or 0) ** 2 * 100 >= 1 << 63:
        raise ValueError("the vectors' inner products don't fit into 64 bits; use a smaller scale")
    out, batches = None, max(1, -(-count // max_anchors))
    for i in range(batches):
        chosen = rows.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(batches)) == i)).dropDuplicates(["id"]).orderBy("id").drop("is_anchor").toArrow().combine_chunks()
        ids, labels, lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in chosen.columns)
        anchors = _for_positives(ids.to_numpy(), labels.to_numpy(), _matrix(lists, dim or 0))
        near = written(_best(rows, anchors, positives).drop("positive_id"), "positives")
        anchors = _for_negatives(anchors, near.collect(), positives, low, high)  # at most ``positives`` rows for each anchor of the batch
        found = written(_best(rows, anchors, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
                        .join(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "positive_id"])
                        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives")
        out = found if out is None else out.unionByName(found)
    return out
