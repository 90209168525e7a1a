"""The nightly refresh of orders and payments, and monthly revenue before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered, money_sum, month_key
from shoplens.session import work_dir
from shoplens.sources.refresh import refresh_table
from shoplens.sources.tables import Tables, distinct_rows, table_path
from shoplens.streaming.common import update_stream


def monthly_delivered(orders: DataFrame, payments: DataFrame, suffix: str) -> DataFrame:
    """Delivered orders and their payments by purchase month; repeated rows count once."""
    delivered = distinct_rows(orders.filter(is_delivered()).select("order_id", month_key("order_purchase_timestamp").alias("order_month"))
                              .filter(F.col("order_month").isNotNull()), "shop_orders")
    paid = (distinct_rows(payments.select("order_id", "payment_sequential", "payment_value"), "shop_payments")
            .groupBy("order_id").agg(money_sum().alias("paid")))
    return delivered.join(paid, "order_id", "left").groupBy("order_month").agg(
        F.count("*").alias(f"orders_{suffix}"), F.coalesce(money_sum("paid"), F.lit(0)).cast("decimal(18,2)").alias(f"revenue_{suffix}"))


def nightly_order_refresh(t: Tables, order_updates: str, payment_updates: str, state_dir: str) -> DataFrame:
    """Bring orders and payments up to date and compare each month's delivered orders and revenue.

    ``state_dir`` keeps the current tables (``shop_orders``, ``shop_payments``) and
    what has been taken in, so a later run only reads new files.
    """
    spark = t.spark
    orders = refresh_table(t.orders, update_stream(spark, order_updates, "shop_orders"), "shop_orders", state_dir)
    payments = refresh_table(t.payments, update_stream(spark, payment_updates, "shop_payments"), "shop_payments", state_dir)
    both = monthly_delivered(t.orders, t.payments, "before").join(monthly_delivered(orders, payments, "after"), "order_month", "full")
    columns = ("orders_before", "orders_after", "revenue_before", "revenue_after")
    kinds = {"o": "bigint", "r": "decimal(18,2)"}
    return both.select("order_month", *[F.coalesce(c, F.lit(0)).cast(kinds[c[0]]).alias(c) for c in columns]).orderBy("order_month")


def nightly_order_refresh_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return nightly_order_refresh(Tables(spark, base_dir), table_path(base_dir, "shop_order_updates"), table_path(base_dir, "shop_payment_updates"),
                                 state_dir or work_dir(spark, "order-refresh"))
