"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

All vectors are projected on many lines. Two vectors collide on a line if one
lies in a window around the other; near ones do on most lines, others on few. So
vectors are sorted along a line, each is met with those in its window there, and
the collisions on all lines are counted. Pairs with enough of them are verified
by their cosine. Window and count follow from the share of near pairs that may be
missed.

Only vectors that project most strongly on the same axes of a random rotation are
sorted together, which keeps the number of pairs in hand low; several rotations
make up for near vectors that one of them parts. Equal vectors are one row. Large
cells are cut into blocks and compared block by block, and only sums and a chain
of links leave a task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import written

LINES = 16
_SCALE = 8192  # projections are kept as small integers
_BLOCK = 2048  # rows of a cell that are compared with another block at once


@dataclass
class Projections:
    """The lines, the windows and count on them, and the rotations of each table of cells."""

    threshold: float
    lines: np.ndarray
    window: int
    widest: int
    least: int
    rotations: np.ndarray

    @classmethod
    def calibrated(cls, dim: int, threshold: float, recall: float, seed: int = 11) -> "Projections":
        """Find at least ``recall`` of the pairs whose cosine is ``threshold``, and more of the nearer ones."""
        rng, missed = np.random.default_rng(seed), 1 - recall
        turn = lambda: np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        lines = np.concatenate([turn() for _ in range(-(-LINES // dim))], axis=1)[:, :LINES]
        spread = math.sqrt(2 * (1 - threshold) / dim)  # of the distance on a line at the threshold
        inside = math.erf(2 / math.sqrt(2))
        least, lost = 0, 0.0
        while lost + (p := math.comb(LINES, least) * inside ** least * (1 - inside) ** (LINES - least)) < missed / 10:
            least, lost = least + 1, lost + p
        a, b = rng.normal(size=(2, 4000, dim))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = threshold * a + math.sqrt(max(0.0, 1 - threshold ** 2)) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
        pair, together = np.stack([turn(), turn()]), 0.0
        together = np.mean(_cells(a, pair[None])[:, 0] == _cells(b, pair[None])[:, 0])
        tables = math.ceil(math.log(missed * 0.9) / math.log(1 - min(together, 0.999)))
        window, widest = (math.ceil(k * spread * _SCALE) + 1 for k in (2, 5))
        return cls(threshold, lines, window, widest, least, np.stack([np.stack([turn(), turn()]) for _ in range(tables)]))


def _cells(unit: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """For each vector and table, the pair of axes and signs on which it projects most strongly."""
    out = np.zeros((len(unit), len(rotations)), dtype=np.int64)
    for t, pair in enumerate(rotations):
        for rotation in pair:
            on = unit @ rotation
            axis = np.abs(on).argmax(axis=1)
            out[:, t] = out[:, t] * 2 * unit.shape[1] + 2 * axis + (on[np.arange(len(unit)), axis] > 0)
    return out


def _unit(batch: pa.RecordBatch, column: int, dim: int) -> np.ndarray:
    """The vectors with length 1 in double precision, filled up with zeros to ``dim``."""
    lists = batch.column(column)
    sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((batch.num_rows, dim))
    out[np.arange(dim) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-320)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def is_direction(vector: str | Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(vectors: DataFrame, plan: Projections) -> DataFrame:
    """Add ``cells`` (one per table) and ``line`` (the projections) to distinct vectors."""
    sent = vectors.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = sent.value
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                unit = _unit(part, 2, len(plan.lines))
                cells = _cells(unit, plan.rotations)
                on = np.rint(unit @ plan.lines * _SCALE).astype(np.int16)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells), pa.list_(pa.int64())), pa.array(list(on), pa.list_(pa.int16()))],
                                                 [*part.schema.names, "cells", "line"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"node long, copies long, vector {kind}, cells array<long>, line array<short>")


def _hang_together(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same root: the smallest row of their chain."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _links_within(rows: pa.Table, plan: Projections) -> pa.RecordBatch:
    """Links among rows that are sorted by group and first line: their sums, and a chain that holds them together."""
    batch = rows.combine_chunks().to_batches()[0]
    group, table, own, whole, node, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
    unit = _unit(batch, 6, len(plan.lines))
    cells, line = (batch.column(i).flatten().to_numpy().reshape(len(group), -1) for i in (7, 8))
    first, root, links = line[:, 0].astype(np.int32), np.arange(len(group)), np.zeros(len(group), np.int64)
    a, step, order = np.arange(len(group)), 0, np.arange(cells.shape[1])
    while True:
        step += 1  # each row meets the next one in its window, then the one after
        a = a[:np.searchsorted(a, len(group) - step)]
        a = a[(group[a] == group[a + step]) & (first[a + step] - first[a] <= plan.widest)]
        if not len(a):
            break
        x = a[whole[a] | (own[a] != own[a + step])]
        x = x[(np.abs(line[x] - line[x + step]) <= plan.window).sum(axis=1) >= plan.least]
        x = x[~((cells[x] == cells[x + step]) & (order < table[x][:, None])).any(axis=1)]  # counted in an earlier table
        x = x[np.einsum("ij,ij->i", unit[x], unit[x + step]) >= plan.threshold]
        links[x] += copies[x + step]
        links[x + step] += copies[x]
        _hang_together(root, x, x + step)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])], ["node", "root", "links"])


def _found(placed: DataFrame, plan: Projections) -> DataFrame:
    """(node, root, links): for each place where a vector is linked, with how many, and one of its group there."""
    cells = placed.select("node", F.size("vector").alias("dim"), F.posexplode("cells").alias("table", "cell"))
    shared = cells.groupBy("dim", "table", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(_BLOCK)).cast("int")
    places = (cells.join(shared, ["dim", "table", "cell"]).select("node", F.struct("table", "cell", blocks.alias("blocks")).alias("place"))
              .groupBy("node").agg(F.collect_list("place").alias("places")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    rows = (placed.join(places, "node").withColumn("place", F.explode("places"))
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
            .select(F.xxhash64(F.size("vector"), "place.table", "place.cell", low, high).alias("group"), "place.table", "own",
                    (low == high).alias("whole"), "node", "copies", "vector", "cells", "line"))
    sent = placed.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 2 * _BLOCK:
                continue
            rows = pa.Table.from_batches(held)
            group = rows.column(0).to_numpy()
            done = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if done:
                yield _links_within(rows.slice(0, done), sent.value)
            held = rows.slice(done).to_batches()
        if held and sum(b.num_rows for b in held):
            yield _links_within(pa.Table.from_batches(held), sent.value)

    return (rows.repartition("group").sortWithinPartitions("group", F.get("line", F.lit(0)))
            .mapInArrow(run, "node long, root long, links long"))


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     threshold: float = 0.95, recall: float = 0.995) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by chains of links.

    Returns one row per input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id of the group) and ``kept`` (it
    is the row's own). Vectors that are null, empty or zero, or hold a null or a
    value that isn't finite, link with nothing; vectors of different lengths don't
    link. Equal vectors link with each other. A null id is never the smallest
    unless the group has no other. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    fit = rows.filter(is_direction("vector"))
    distinct = fit.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = written(distinct.select(F.monotonically_increasing_id().alias("node"), "first_id", "copies", "vector"), "vectors")
    plan = Projections.calibrated(distinct.agg(F.max(F.size("vector"))).first()[0] or 1, threshold, recall)
    placed = written(_placed(distinct.select("node", "copies", "vector"), plan), "placed")
    found = written(_found(placed, plan), "links")
    roots = connected_components(found, "node", "root").select(F.col("node").alias("linked"), "root")
    linked = (distinct.drop("vector").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots, F.col("node") == F.col("linked"), "left").withColumn("root", F.coalesce("root", "node")))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(linked.join(smallest, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "groups")
    by_vector = distinct.select("node", F.col("vector").alias("same")).join(groups, "node")
    joined = rows.join(by_vector, F.when(is_direction("vector"), F.col("vector")) == F.col("same"), "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
