"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import remove_folder, work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps never compute ``df`` again, and a lost
    executor takes nothing with it.
    """
    return _write(df, work_dir(df.sparkSession, name))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Writes each step of a loop and removes the one before, which only that step has read."""

    def __init__(self, name: str):
        self.name, self.path = name, None

    def written(self, df: DataFrame) -> DataFrame:
        before, self.path = self.path, work_dir(df.sparkSession, self.name)
        out = _write(df, self.path)
        if before:
            remove_folder(df.sparkSession, before)
        return out
