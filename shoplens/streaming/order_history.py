"""Every state that each order has had, so that a report can be run as of an earlier time.

A state holds from the export that shows it until the next export that shows the
order again. Nightly updates are taken in as in ``refresh``: a later run reads new
files only, and a stop loses nothing. A row that arrives late goes between the
states that it belongs between, and the one before it ends earlier from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import work_dir
from shoplens.sources.refresh import EXPORTED, refresh_table
from shoplens.sources.tables import ROW_KEYS, SCHEMAS, Tables, table_path
from shoplens.streaming.common import update_stream

START, END = "valid_from", "valid_to"


def with_states(rows: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Add updates to an export or an earlier history; states that are there already change nothing."""
    key = ROW_KEYS[table]
    if START not in rows.columns:
        rows = rows.withColumn(START, F.lit(None).cast("timestamp_ntz"))
    states = rows.drop(END).unionByName(updates.withColumnRenamed(EXPORTED, START)).repartition(*key).distinct()
    following = F.lead(START).over(Window.partitionBy(*key).orderBy(F.col(START).asc_nulls_first()))
    return states.select(*SCHEMAS[table].names, START, following.alias(END))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The table as it stood at ``moment``, which counts as the time of the session's other timestamps without zone."""
    at = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col(START).isNull() | (F.col(START) <= at)) & (F.col(END).isNull() | (F.col(END) > at))
    return history.filter(holds).drop(START, END)


def order_history(t: Tables, updates: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in new order updates and return the written history; the same ``state_dir`` continues where the last run stopped."""
    stream = update_stream(t.spark, updates, "shop_orders", max_files_per_trigger)
    return refresh_table(t.orders, stream, "shop_orders", f"{state_dir}/history", combine=with_states)


def order_history_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return order_history(Tables(spark, base_dir), table_path(base_dir, "shop_order_updates"), state_dir or work_dir(spark, "order-history"))
