"""Ingest the raw exports: declared schemas, quarantine of incomplete rows, repeats once.

Each export is read with its declared schema (order timestamps as
``timestamp_ntz``). A row missing a required value goes to the quarantine
table with its table name, the reason and the row as JSON, and nowhere else;
the other rows are written once each (whole-row distinct). Every table is
written with overwrite semantics. A table already written is kept on a rerun only
if the files of its export are still the same; one that has grown is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import job_dir
from shoplens.sources.marks import read_mark, source_state, write_mark
from shoplens.sources.tables import REQUIRED_COLUMNS, TABLE_NAMES, read_table, table_path


def rejection_reason(name: str) -> F.Column:
    """'missing: a, b' naming the required columns that are null, or null when none is."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[name]]))
    return F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))


def ingest_table(spark: SparkSession, source_dir: str, target_dir: str, name: str, fmt: str = "parquet",
                 resume: bool = True) -> None:
    """Write one export's clean table and its quarantined rows."""
    table_out = f"{target_dir}/tables/{name}"
    mark, state = f"{target_dir}/marks/{name}", source_state(spark, [table_path(source_dir, name, fmt)])
    if resume and read_mark(spark, mark) == state:
        return
    write_mark(spark, mark, "unfinished")
    raw = read_table(spark, source_dir, name, fmt)
    tagged = raw.withColumn("_reason", rejection_reason(name))
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*raw.columns)).alias("row_json"))
    rejected.write.mode("overwrite").parquet(f"{target_dir}/quarantine/{name}")
    tagged.filter(F.col("_reason").isNull()).drop("_reason").distinct() \
        .write.mode("overwrite").parquet(table_out)
    write_mark(spark, mark, state)


def ingest_raw_exports(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "parquet",
                       resume: bool = True) -> DataFrame:
    """Ingest all eight exports and report rows read, rejected, written and repeated per table."""
    counts = []
    for name in TABLE_NAMES:
        ingest_table(spark, source_dir, target_dir, name, fmt, resume)
        read = read_table(spark, source_dir, name, fmt).count()
        rejected = spark.read.parquet(f"{target_dir}/quarantine/{name}").count()
        written = spark.read.parquet(f"{target_dir}/tables/{name}").count()
        counts.append((name, read, rejected, written, read - rejected - written))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint, rows_repeated bigint")


def ingest_raw_exports_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    return ingest_raw_exports(spark, base_dir, target_dir or job_dir(spark, "ingest", base_dir))
