"""Load the CSV exports into the tables of a named database, and profile what arrived.

Columns are matched by their names in the header. Files and columns with other
names are given by a mapping. Every load writes a table's rows to a new folder and
then points the table there, so a stopped load leaves the old table as it was, and
queries that run meanwhile keep reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import work_dir
from shoplens.sources.tables import SCHEMAS, TABLE_NAMES, table_path


def read_csv_export(spark: SparkSession, path: str, table: str, columns: dict[str, str] | None = None) -> DataFrame:
    """An export with a header, in whatever column order, with the table's columns and types.

    ``columns`` gives the header's names of columns that are called otherwise there.
    Empty fields are null, and all other text stays as it is. A header with missing,
    unknown or repeated names and a value that isn't of its column's type are errors.
    """
    called = columns or {}
    expected = [called.get(name, name) for name in SCHEMAS[table].names]
    raw = (spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=False, mode="FAILFAST", maxCharsPerColumn=-1)
           .csv(path))
    missing, unknown = sorted(set(expected) - set(raw.columns)), sorted(set(raw.columns) - set(expected))
    if missing or unknown:
        raise ValueError(f"the header of {path} lacks {missing} and has unknown {unknown}")
    return raw.select(*[F.nullif(F.col(f"`{source}`"), F.lit("")).cast(f.dataType).alias(f.name) for source, f in zip(expected, SCHEMAS[table].fields)])


def replace_table(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Write ``rows`` and make them the content of the table, which is created if it isn't there."""
    path, name = work_dir(spark, f"table-{table}"), f"`{database}`.`{table}`"
    rows.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)


def load_database(spark: SparkSession, source_dir: str, database: str, paths: dict[str, str] | None = None,
                  columns: dict[str, dict[str, str]] | None = None) -> None:
    """Load all eight exports of ``source_dir`` (``<table>.csv``, or as ``paths`` says) into ``database``.

    All headers are looked at before the first table is written.
    """
    paths, columns = paths or {}, columns or {}
    exports = {n: read_csv_export(spark, paths.get(n) or table_path(source_dir, n, "csv"), n, columns.get(n)) for n in TABLE_NAMES}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{work_dir(spark, 'database')}'")
    for name, rows in exports.items():
        replace_table(spark, database, name, rows)


def column_profile(name: str, rows: DataFrame) -> DataFrame:
    """Per column of a table: rows, non-null and distinct values, and characters of text.

    Equal values of a column are first counted to one row, so neither a frequent
    value nor the distinct count of a wide table needs one task.
    """
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                        F.col(f"`{f.name}`").cast("string").alias("value")) for f in rows.schema.fields]
    values = (rows.select(F.explode(F.array(*columns)).alias("c")).groupBy("c.column_name", "c.is_text", "c.value").agg(F.count("*").alias("n")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"), F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("is_text"), F.char_length("value") * F.col("n"))).alias("characters"))
    every = rows.sparkSession.createDataFrame([(name, f.name) for f in rows.schema.fields], "table_name string, column_name string")
    counts = ("rows", "non_null", "distinct_values", "characters")
    return every.join(found, "column_name", "left").select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def database_profile(spark: SparkSession, database: str) -> DataFrame:
    """The profile of every column of the eight tables, read from the database by name."""
    out = None
    for name in TABLE_NAMES:
        profile = column_profile(name, spark.table(f"`{database}`.`{name}`"))
        out = profile if out is None else out.unionByName(profile)
    return out
