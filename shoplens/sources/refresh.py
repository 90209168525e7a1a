"""Orders and payments kept current by nightly updates, in whatever order these arrive.

Updates come as files in a folder (or one growing set of files), read as a stream,
so a run takes only the files that no earlier run has taken. Every row names the
export it is from, and the row of the latest export wins, not the one that arrives
last. Each micro-batch merges the table's last version with the new rows into the
next version. A version depends only on the one before and its batch, so a batch
that is replayed after a stop writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import remove_folder
from shoplens.sources.marks import exists, names_below
from shoplens.sources.tables import ROW_KEYS, SCHEMAS

EXPORTED = "exported_at"


def update_schema(table: str) -> T.StructType:
    """The columns of ``table``'s updates: its own and the time of the nightly export."""
    return T.StructType([*SCHEMAS[table].fields, T.StructField(EXPORTED, T.TimestampNTZType())])


def with_updates(rows: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """One row per key: the update of the latest export, or the row of ``rows`` where there is none.

    ``rows`` may be an export or an earlier result, whose column ``exported_at`` is
    null for rows that were never updated.
    """
    key, columns = ROW_KEYS[table], [c for c in SCHEMAS[table].names if c not in ROW_KEYS[table]]
    if EXPORTED not in rows.columns:
        rows = rows.withColumn(EXPORTED, F.lit(None).cast("timestamp_ntz"))
    # Nulls are the smallest, so any update beats the export.
    latest = (rows.unionByName(updates).groupBy(*key).agg(F.max(F.struct(EXPORTED, F.struct(*columns).alias("row"))).alias("latest")))
    return latest.select(*key, *[F.col("latest.row")[c].alias(c) for c in columns], F.col("latest")[EXPORTED].alias(EXPORTED)).select(*SCHEMAS[table].names, EXPORTED)


def last_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The folder of the newest complete version, or of the newest one older than ``before``."""
    versions = sorted((int(f.partition("=")[2]), f) for f in names_below(spark, table_dir) if f.startswith("version="))
    for number, folder in reversed(versions):
        if (before is None or number < before) and exists(spark, f"{table_dir}/{folder}/_SUCCESS"):
            return f"{table_dir}/{folder}"
    return None


def refresh_table(export: DataFrame, updates: DataFrame, table: str, state_dir: str,
                  after: Callable[[DataFrame, int], None] | None = None,
                  combine: Callable[[DataFrame, DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Take in the updates that have arrived since the last run and return the current table.

    ``updates`` is a stream; ``state_dir`` holds the table's versions and what has
    been taken, and must be the same in every run. ``after`` is called with the new
    table and its version after each batch; it may be called again with the same.
    ``combine`` makes a version from the one before and a batch, ``with_updates`` if
    not given; it must make the same of a batch that it gets twice.
    """
    spark, table_dir, made = export.sparkSession, f"{state_dir}/{table}", []

    def merge(batch: DataFrame, number: int) -> None:
        before = last_version(spark, table_dir, number)
        rows = spark.read.parquet(before) if before else export
        path = f"{table_dir}/version={number}"
        (combine or with_updates)(rows, batch, table).write.mode("overwrite").parquet(path)
        made.append(path)
        if len(made) > 2:  # a replay needs the version before the last, no older one
            remove_folder(spark, made.pop(0))
        if after:
            after(spark.read.parquet(path), number)

    query = (updates.writeStream.foreachBatch(merge).option("checkpointLocation", f"{state_dir}/_checkpoint/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if last_version(spark, table_dir) is None:  # no update yet
        merge(spark.createDataFrame([], update_schema(table)), -1)
    return spark.read.parquet(last_version(spark, table_dir))
