"""Dropping lines that many documents share, with levelled sorted runs of line keys.

The keys of lines already kept somewhere live in sorted runs. Documents come in
batches, those with the largest ids first; the keys of a batch are merged
against the runs by anti-joins, and those not found there are kept by the
batch and become a new run. When a level has collected ``fanout`` runs they are
merged into one of the next level, so a batch is never compared with more than
a few runs for each power of ``fanout``. Runs in a folder of their own can be
opened again, so later documents lose the lines that earlier ones keep.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.storage import written
from shoplens.session import work_dir
from shoplens.sources.marks import names_below, read_mark, write_mark

BLANKS = b" \t\n\x0b\x0c\r"
_KEEPERS = "key long, keeper long"


class LineRuns:
    """Sorted runs of (key, keeper), levelled by age; ``keeper`` is the document that keeps the line.

    Each run is cut into the same buckets by key, one sorted file for each, so an
    anti-join with it reads it as it lies, without a shuffle or sort. ``folder``
    holds the runs and lists of them; runs listed there by ``save`` are opened
    again. Without it they go to a new folder below the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout, self.folder = spark, fanout, folder or work_dir(spark, "line-runs")
        self.lists = f"{self.folder}/lists"
        self.buckets, self.levels = int(spark.conf.get("spark.sql.shuffle.partitions")), []
        for name in reversed(names_below(spark, self.lists)):
            if text := read_mark(spark, f"{self.lists}/{name}"):  # empty if a stop cut it off
                saved = json.loads(text)
                self.buckets, self.levels = saved["buckets"], saved["levels"]
                break

    def save(self) -> None:
        """List the present runs for a later call. Merged ones stay in the folder, no longer listed."""
        number = len(names_below(self.spark, self.lists))
        write_mark(self.spark, f"{self.lists}/{number:09d}", json.dumps({"buckets": self.buckets, "levels": self.levels}))

    def _paths(self) -> list[str]:
        return [f"{self.folder}/{run}" for level in self.levels for run in level]

    def all(self) -> DataFrame:
        """(key, keeper) of all runs."""
        paths = self._paths()
        return self.spark.read.schema(_KEEPERS).parquet(*paths) if paths else self.spark.createDataFrame([], _KEEPERS)

    @contextmanager
    def _sorted_runs(self) -> Iterator[list[DataFrame]]:
        """The runs as tables whose buckets and order Spark knows; these exist within the context only."""
        ordered, names = "spark.sql.legacy.bucketedTableScan.outputOrdering", []
        before = self.spark.conf.get(ordered)
        self.spark.conf.set(ordered, "true")
        try:
            for path in self._paths():
                names.append(f"line_run_{uuid.uuid4().hex}")
                self.spark.sql(f"CREATE TABLE {names[-1]} (key BIGINT, keeper BIGINT) USING parquet "
                               f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS LOCATION '{path}'")
            yield [self.spark.table(name) for name in names]
        finally:
            self.spark.conf.set(ordered, before)
            for name in names:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files stay

    def missing(self, keys: DataFrame, runs: list[DataFrame]) -> DataFrame:
        """The rows of ``keys`` whose key is in none of the runs."""
        for run in runs:
            keys = keys.join(run.hint("merge"), "key", "left_anti")
        return keys

    def add_new(self, batch: DataFrame) -> None:
        """Add the keys of ``batch`` (key, keeper), each there once, that no run holds yet."""
        if self.levels:
            # Written first: Spark would move the joins before the grouping that made the keys single.
            batch = written(batch, "line-keys")
        with self._sorted_runs() as runs:
            self._put(self.missing(batch, runs), 0)

    def _put(self, rows: DataFrame, level: int) -> None:
        name = f"run-{uuid.uuid4().hex}"
        table = name.replace("-", "_")
        # Dealt as the buckets are, so each bucket is one file.
        (rows.select("key", "keeper").repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/{name}").saveAsTable(table))
        self.spark.sql(f"DROP TABLE {table}")
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            merged = self.spark.read.schema(_KEEPERS).parquet(*[f"{self.folder}/{run}" for run in self.levels[level]])
            self.levels[level] = []
            self._put(merged, level + 1)


def line_key(line: bytes, min_chars: int) -> int | None:
    """Hash of a line without outer blanks and with A-Z lower-cased; None if it has under ``min_chars`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def _shared_lines(docs: DataFrame, id_column: str, text_column: str, min_chars: int, min_documents: int, runs: LineRuns) -> DataFrame:
    """(key, id) of the long lines that a run holds or ``min_documents`` documents have, once for each row of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({k for line in text.as_py().encode().split(b"\n") if (k := line_key(line, min_chars)) is not None})
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .filter(F.col("id").isNotNull() & F.col("text").isNotNull()))
    lines = written(texts.mapInArrow(run, "id long, keys array<long>").select("id", F.explode("keys").alias("key")), "lines")
    shared = lines.groupBy("key").agg(F.count_distinct("id").alias("n"))
    if runs.levels:
        held = runs.all().select("key", F.lit(True).alias("held"))
        shared = shared.join(held, "key", "left").filter((F.col("n") >= min_documents) | F.col("held"))
    else:
        shared = shared.filter(F.col("n") >= min_documents)
    # Written first: a join with the counts themselves could not split a very common line.
    return written(lines.join(written(shared.select("key"), "shared-keys"), "key"), "shared-lines")


def repeated_lines(docs: DataFrame, id_column: str, text_column: str, min_chars: int, min_documents: int,
                   batches: int, folder: str | None = None) -> DataFrame:
    """(id, keys): for each document that must lose lines, the keys of those lines."""
    runs = LineRuns(docs.sparkSession, folder)
    lines = _shared_lines(docs, id_column, text_column, min_chars, min_documents, runs)
    edges = lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(edges)), None]
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = lines
        if low is not None:
            batch = batch.filter(F.col("id") > low)
        if high is not None:
            batch = batch.filter(F.col("id") <= high)
        runs.add_new(batch.groupBy("key").agg(F.max("id").alias("keeper")))
    if folder:
        runs.save()
    lost = lines.join(runs.all(), "key").filter("id != keeper")
    return lost.groupBy("id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40,
                        min_documents: int = 5, batches: int = 4, runs_dir: str | None = None) -> DataFrame:
    """Remove long lines that many documents share from all but the one with the largest id.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased. Those of at least ``min_chars`` characters found in at least
    ``min_documents`` documents stay only in the document with the largest id
    that holds them, there as often as they stand. The rest of each text is
    unchanged.

    Returns the rows with all their columns, the text without the dropped lines
    and ``n_lines`` and ``n_dropped`` (which replace columns of these names). A
    null text stays null and counts as one line, as an empty one does. Rows with
    a null id keep all lines and don't count as holding them; rows with equal
    ids are one document. Ids are integers.

    ``runs_dir`` keeps what this call has learnt for later ones: documents of a later
    call lose every line that a document of an earlier call keeps. Other lines count
    by the documents of their own call. Giving the same documents again changes nothing.
    """
    lost = written(repeated_lines(docs, id_column, text_column, min_chars, min_documents, batches, runs_dir), "lost-lines")
    docs = docs.drop("n_lines", "n_dropped")
    place = docs.columns.index(text_column)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, lines, dropped = [], [], []
            for text, keys in zip(part.column(place), part.column(part.num_columns - 1)):
                text, keys = text.as_py(), keys.as_py()
                split = (text or "").split("\n")
                kept = split
                if keys:
                    keys = set(keys)
                    kept = [line for line in split if line_key(line.encode(), min_chars) not in keys]
                    text = "\n".join(kept)
                texts.append(text)
                lines.append(len(split))
                dropped.append(len(split) - len(kept))
            columns = part.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*part.schema.names[:-1], "n_lines", "n_dropped"])

    # A merge join at every size: what documents lose grows with them, so it is never sent to all tasks.
    joined = docs.join(lost.select(F.col("id").alias("_lost_id"), F.col("keys").alias("_lost_keys")).hint("merge"),
                       F.col(id_column) == F.col("_lost_id"), "left").drop("_lost_id")
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return joined.mapInArrow(run, schema)
