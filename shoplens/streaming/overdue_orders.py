"""Open orders past their promised date, kept current while order updates stream in.

Every batch of updates moves the clock to its latest export. So an order can come
on the list without an update of its own, when its promised date passes, and it
leaves the list when it is delivered or canceled. The list is written anew after
each batch from the orders as they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days, is_open
from shoplens.session import work_dir
from shoplens.sources.refresh import EXPORTED, last_version, refresh_table
from shoplens.sources.tables import Tables, table_path
from shoplens.streaming.common import update_stream

def overdue_orders(orders: DataFrame) -> DataFrame:
    """Open orders whose promised date is before the day of the latest export; a null status is open."""
    today = orders.agg(F.to_date(F.max(EXPORTED)).alias("today")).scalar()
    promised = F.to_date("order_estimated_delivery_date")
    return (orders.filter(is_open()).select("order_id", "customer_id", "order_status", promised.alias("promised_date"),
                                          calendar_days("order_estimated_delivery_date", today).cast("int").alias("days_overdue"))
            .filter(F.col("days_overdue") >= 1))


def run_overdue_orders(t: Tables, updates: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in new updates and return the list; the same ``state_dir`` continues from where the last run stopped."""
    lists = f"{state_dir}/overdue"

    def write_list(orders: DataFrame, version: int) -> None:
        overdue_orders(orders).write.mode("overwrite").parquet(f"{lists}/version={version}")

    refresh_table(t.orders, update_stream(t.spark, updates, "shop_orders", max_files_per_trigger), "shop_orders", state_dir, write_list)
    return t.spark.read.parquet(last_version(t.spark, lists)).orderBy("order_id")


def streaming_overdue_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_overdue_orders(Tables(spark, base_dir), table_path(base_dir, "shop_order_updates"), work_dir(spark, "overdue-orders"))
