"""Revenue analyses: monthly growth, categories, payment types, monthly volume.

These follow the database report: statuses compared without regard to letter
case, inner joins, and sums over the joined rows. Per-order pre-aggregation
replaces the line-by-payment fan-out wherever the result is the same, so the
shuffles carry one row per order instead of one per joined pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered, month_key, percent, round_half_up
from shoplens.plans.common import (accounts, delivered_orders, items, order_payment_totals, payments)
from shoplens.sources.tables import Tables, distinct_rows

MONEY = "decimal(18,2)"


def monthly_revenue_growth(t: Tables) -> DataFrame:
    """Monthly delivered revenue with previous month, month-over-month percent and running total."""
    o = delivered_orders(t, "order_purchase_timestamp")
    joined = o.join(payments(t, "payment_value"), "order_id")
    monthly = (joined.groupBy(month_key("order_purchase_timestamp").alias("order_month"))
               .agg(F.round(F.sum("payment_value"), 2).cast(MONEY).alias("revenue")))
    # One row per month: the ordered window runs over a small, bounded frame.
    by_month = Window.orderBy(F.asc_nulls_first("order_month"))
    prev = F.lag("revenue").over(by_month)
    running = F.sum("revenue").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select(
        "order_month", "revenue", prev.cast(MONEY).alias("prev_month"),
        round_half_up((F.col("revenue") - prev) * 100 / F.nullif(prev, F.lit(0)), 2).alias("mom_growth_pct"),
        F.round(running, 2).cast(MONEY).alias("cumulative_revenue"))
        .orderBy(F.asc_nulls_first("order_month")))


def category_revenue(t: Tables) -> DataFrame:
    """Per category (null a group) over delivered order lines x payments.

    Equal to summing the line-by-payment join, but computed from per-order
    totals: each line of an order contributes that order's payment sum.
    Columns: product_category_name, total_orders, revenue (unrounded), value_rows.
    """
    o = delivered_orders(t)
    lines = items(t, "product_id").join(t.products.select("product_id", "product_category_name"), "product_id")
    per_order_cat = (lines.join(o, "order_id")
                     .groupBy("order_id", "product_category_name").agg(F.count(F.lit(1)).alias("lines")))
    joined = per_order_cat.join(order_payment_totals(t), "order_id")
    return (joined.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(F.col("paid") * F.col("lines")).cast("decimal(28,2)").alias("revenue"),
                 F.sum(F.col("paid_values") * F.col("lines")).alias("value_rows")))


def top_categories(t: Tables, n: int = 10) -> DataFrame:
    """Top-n categories by delivered revenue, with distinct orders, mean payment row and rank."""
    cats = category_revenue(t)
    # One row per category: the ranking window spans the short category list.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    ranked = cats.select(
        "product_category_name", "total_orders", "revenue",
        F.round("revenue", 2).cast(MONEY).alias("total_revenue"),
        round_half_up(F.col("revenue") / F.nullif(F.col("value_rows"), F.lit(0)), 2).alias("avg_order_value"),
        rank.cast("int").alias("revenue_rank"))
    return (ranked.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_category_name"))
            .limit(n).drop("revenue"))


def top_categories_english(t: Tables, n: int = 10) -> DataFrame:
    """top_categories with each category slug's English name (null if untranslated)."""
    names = distinct_rows(t.category_names, "shop_category_names")
    top = top_categories(t, n)
    return (top.join(names, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english", "total_orders",
                    "total_revenue", "avg_order_value", "revenue_rank")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_first("product_category_name")))


def category_revenue_share(t: Tables) -> DataFrame:
    """Pareto view: each category's share of revenue and the running share by rank (ties share it)."""
    cats = category_revenue(t)
    # One row per category: the windows span the short category list.
    by_rev = Window.orderBy(F.desc_nulls_last("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    running = F.sum("revenue").over(by_rev.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (cats.select(
        "product_category_name", F.col("revenue").cast(MONEY).alias("total_revenue"),
        F.rank().over(by_rev).cast("int").alias("revenue_rank"),
        percent("revenue", total).alias("pct_of_revenue"),
        percent(running, total).alias("cumulative_pct"))
        .orderBy("revenue_rank", F.asc_nulls_first("product_category_name")))


def revenue_by_payment_type(t: Tables) -> DataFrame:
    """Per payment type: delivered orders, revenue, mean payment and mean instalments."""
    o = delivered_orders(t)
    p = payments(t, "payment_type", "payment_value", "payment_installments")
    per_order = (p.join(o, "order_id").groupBy("payment_type", "order_id")
                 .agg(F.sum("payment_value").alias("v"), F.count("payment_value").alias("nv"),
                      F.sum("payment_installments").alias("i"), F.count("payment_installments").alias("ni")))
    agg = per_order.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("v").alias("v"), F.sum("nv").alias("nv"),
        F.sum("i").alias("i"), F.sum("ni").alias("ni"))
    return (agg.select(
        "payment_type", "orders", F.round("v", 2).cast(MONEY).alias("total_revenue"),
        round_half_up(F.col("v") / F.nullif(F.col("nv"), F.lit(0)), 2).alias("avg_order_value"),
        round_half_up(F.col("i").cast("decimal(20,0)") / F.nullif(F.col("ni"), F.lit(0)), 1).alias("avg_installments"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("payment_type")))


def _monthly_delivered_with_persons(t: Tables) -> DataFrame:
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    return (o.join(accounts(t, "customer_unique_id"), "customer_id", "left")
            .select("order_id", "customer_unique_id", month_key("order_purchase_timestamp").alias("order_month")))


def monthly_order_volume(t: Tables) -> DataFrame:
    """Per purchase month: delivered orders, distinct buying persons and revenue."""
    base = _monthly_delivered_with_persons(t)
    paid = order_payment_totals(t).select("order_id", "paid")
    return (base.join(paid, "order_id", "left").groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_unique_id").alias("customers"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("revenue"))
            .orderBy("order_month"))


def approx_monthly_unique_customers(t: Tables, log_entries: int = 14) -> DataFrame:
    """Per month, an estimate of distinct buying persons from one theta sketch.

    The sketch keeps 2 ** ``log_entries`` hashes: up to that many persons the
    count is exact, beyond it the standard error is under 1%. No (month, person)
    pairs are shuffled.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", log_entries))
    return (_monthly_delivered_with_persons(t).groupBy("order_month")
            .agg(F.coalesce(sketch, F.lit(0)).cast("long").alias("approx_customers")).orderBy("order_month"))


def avg_first_payment_per_order(t: Tables) -> DataFrame:
    """Mean of each delivered order's first non-null payment (smallest sequence number)."""
    o = delivered_orders(t, exact=True)
    first = (payments(t, "payment_value").filter(F.col("payment_value").isNotNull())
             .groupBy("order_id").agg(F.min_by("payment_value", "payment_sequential").alias("first_value")))
    return (first.join(o, "order_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("first_value").cast("double")).alias("avg_first_payment")))
