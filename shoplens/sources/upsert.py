"""Keyed upsert of export batches into an orders table.

Each batch has a name and is merged on order_id: new orders are inserted and
known orders replaced by the incoming row. The table is kept as a change log:
every batch lands in its own folder, numbered in order of arrival, and a folder
with a commit marker is never written again. The table is the latest row per
key. So a run stopped at any point restarts after the last committed batch, a
batch of a known name is skipped, and writes grow with the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.marks import exists, names_below


def upsert_batch(spark: SparkSession, table_dir: str, name: str, batch: DataFrame,
                 key: tuple[str, ...] = ("order_id",)) -> bool:
    """Commit one batch (repeats within it once); False when one of this name was already committed."""
    changes, label = f"{table_dir}/changes", quote(name, safe="")
    folders = {f.partition("-")[2]: f for f in names_below(spark, changes)}
    folder = folders.get(label) or f"{max([int(f.partition('-')[0]) for f in folders.values()], default=-1) + 1:09d}-{label}"
    if exists(spark, f"{changes}/{folder}/_SUCCESS"):
        return False
    batch.dropDuplicates(list(key)).write.mode("overwrite").parquet(f"{changes}/{folder}")
    return True


def current_table(spark: SparkSession, table_dir: str, columns: list[str],
                  key: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """One row per key: the row of the latest committed batch holding it."""
    folders = [f"{table_dir}/changes/{f}" for f in names_below(spark, f"{table_dir}/changes")]
    committed = [f for f in folders if exists(spark, f"{f}/_SUCCESS")]
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/changes/(\d+)-", 1).cast("int")
    changes = spark.read.parquet(*committed).withColumn("_batch", number)
    value_cols = [c for c in columns if c not in key]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*value_cols), "_batch").alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*columns)


def upsert_batches(spark: SparkSession, table_dir: str, batches: Iterable[tuple[str, DataFrame]],
                   key: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Merge the named ``batches`` in order and return the resulting table."""
    columns = None
    for name, batch in batches:
        columns = columns or batch.columns
        upsert_batch(spark, table_dir, name, batch, key)
    if columns is None:
        raise ValueError("no batches to merge")
    return current_table(spark, table_dir, columns, key)
