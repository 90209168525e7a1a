"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.refresh import update_schema
from shoplens.sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob of itself."""
    if _is_dir(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk, unless the session names a provider.

    The order-id de-duplication keeps one entry per order seen, so its state
    grows with the data; the default provider would hold all of it in executor
    memory.
    """
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def update_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Nightly updates of ``table`` read as a stream, files taken oldest first."""
    reader = spark.readStream.schema(update_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, source))


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders read as a stream with the declared schema, files taken oldest first."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, source))
