"""Order-grain building blocks shared by the analyses.

Each helper projects the needed columns and filters before de-duplicating, so
predicates reach the parquet scan and only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered
from shoplens.sources.tables import Tables, distinct_rows


def delivered_orders(t: Tables, *columns: str, exact: bool = False,
                     require: tuple[str, ...] = ()) -> DataFrame:
    """Distinct delivered orders with ``columns`` (order_id always included).

    ``exact`` selects the byte-exact status test instead of the case-insensitive one;
    ``require`` lists columns that must be non-null.
    """
    cond = is_delivered("order_status", exact=exact)
    for c in require:
        cond = cond & F.col(c).isNotNull()
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return distinct_rows(t.orders.filter(cond).select(*cols), "shop_orders")


def accounts(t: Tables, *columns: str) -> DataFrame:
    """Distinct customer accounts (customer_id plus ``columns``)."""
    cols = ["customer_id"] + [c for c in columns if c != "customer_id"]
    return distinct_rows(t.customers.select(*cols), "shop_customers")


def payments(t: Tables, *columns: str) -> DataFrame:
    """Distinct payment rows with ``columns`` (order_id, payment_sequential always included)."""
    cols = ["order_id", "payment_sequential"] + [c for c in columns if c not in ("order_id", "payment_sequential")]
    return distinct_rows(t.payments.select(*cols), "shop_payments")


def order_payment_totals(t: Tables) -> DataFrame:
    """Per order with a payment row: sum of values (null if all null), non-null values, rows."""
    return (payments(t, "payment_value").groupBy("order_id")
            .agg(F.sum("payment_value").cast("decimal(18,2)").alias("paid"),
                 F.count("payment_value").alias("paid_values"),
                 F.count(F.lit(1)).alias("payment_rows")))


def items(t: Tables, *columns: str) -> DataFrame:
    """Distinct order lines with ``columns`` (order_id, order_item_id always included)."""
    cols = ["order_id", "order_item_id"] + [c for c in columns if c not in ("order_id", "order_item_id")]
    return distinct_rows(t.items.select(*cols), "shop_order_items")


def reviews(t: Tables, *columns: str) -> DataFrame:
    """Distinct reviews with ``columns`` (order_id, review_id always included)."""
    cols = ["order_id", "review_id"] + [c for c in columns if c not in ("order_id", "review_id")]
    return distinct_rows(t.reviews.select(*cols), "shop_reviews")


def snapshot_value(df: DataFrame, column: str, plus_days: int = 0) -> Column:
    """max(column) (+ ``plus_days``) of ``df`` as a scalar subquery column.

    Spark runs the subquery once (a partial max per task, one merged row) and
    hands the value to every row, so no join with the one-row result is needed.
    """
    top = F.max(column)
    if plus_days:
        top = top + F.make_dt_interval(F.lit(plus_days))
    return df.agg(top.alias("snapshot")).scalar()
