"""The order master table: every order with its account, lines, products, payments and reviews.

This is the analysis-script view of the data: left joins that keep every
order, so an order yields max(1, lines) * max(1, payments) * max(1, reviews)
rows and sums of payment_value over the master repeat an order's payments once
per line and per review. Analyses built on the master keep that fan-out on
purpose; the database-style analyses in ``revenue`` do not use it.

All joins but the account's are on order_id: Spark shuffles each side once on
order_id and chains the sort-merge joins without further exchanges. Lines are
joined to products before that (a hot product is handled by AQE's broadcast or
skew-join split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days, month_key
from shoplens.plans.common import items, order_payment_totals, reviews
from shoplens.sources.tables import ROW_KEYS, SCHEMAS, Tables, distinct_rows, one_row_per_key

MASTER_COLUMNS = (
    SCHEMAS["shop_orders"].fieldNames()
    + [c for c in SCHEMAS["shop_customers"].fieldNames() if c != "customer_id"]
    + [c for c in SCHEMAS["shop_order_items"].fieldNames() if c != "order_id"]
    + [c for c in SCHEMAS["shop_products"].fieldNames() if c != "product_id"]
    + [c for c in SCHEMAS["shop_payments"].fieldNames() if c != "order_id"]
    + ["review_score", "order_month", "delivery_days"]
)


# Columns each derived master column is computed from.
DERIVED_FROM = {"order_month": ("order_purchase_timestamp",),
                "delivery_days": ("order_purchase_timestamp", "order_delivered_customer_date")}
# Tables that add columns only, never rows, and the column that joins them.
LOOKUPS = {"shop_customers": "customer_id", "shop_products": "product_id"}


def _part(df: DataFrame, name: str, wanted: set[str] | None) -> DataFrame:
    """One export's rows for the master: all columns, or its key, join and wanted columns."""
    if wanted is None:
        return one_row_per_key(df, name)
    keep = [c for c in df.columns if c in wanted or c in ROW_KEYS[name]]
    return distinct_rows(df.select(*keep), name)


def master_table(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """The master rows; ``columns`` prunes the output.

    Without ``columns`` every export keeps one row per key with all its
    columns, and Catalyst prunes whatever later steps leave unread. With
    ``columns`` each export is first cut to its key, its join columns and the
    wanted columns, then de-duplicated by a hash DISTINCT; the key stays, so the
    fan-out is the same. Accounts and products are left out if none of their
    columns is wanted, as an order has one account and a line one product.
    """
    wanted, lookups = None, set(LOOKUPS)
    if columns is not None:
        wanted = set(columns)
        for c in columns:
            wanted.update(DERIVED_FROM.get(c, ()))
        lookups = {name for name, key in LOOKUPS.items() if wanted & (set(SCHEMAS[name].names) - {key})}
        wanted.update(LOOKUPS[name] for name in lookups)
    orders = _part(t.orders, "shop_orders", wanted)
    if "shop_customers" in lookups:
        orders = orders.join(_part(t.customers, "shop_customers", wanted), "customer_id", "left")
    lines = _part(t.items, "shop_order_items", wanted)
    if "shop_products" in lookups:
        lines = lines.join(_part(t.products, "shop_products", wanted), "product_id", "left")
    pays = _part(t.payments, "shop_payments", wanted)
    scores = distinct_rows(t.reviews.select("order_id", "review_id", "review_score"),
                           "shop_reviews").drop("review_id")
    master = (orders.join(lines, "order_id", "left")
              .join(pays, "order_id", "left")
              .join(scores, "order_id", "left"))
    derived = {"order_month": month_key("order_purchase_timestamp"),
               "delivery_days": elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")}
    for name, value in derived.items():
        if wanted is None or name in wanted:
            master = master.withColumn(name, value)
    return master.select(*(columns or MASTER_COLUMNS))


def master_totals(t: Tables) -> DataFrame:
    """Per order, what its master rows come to, without building them.

    ``rows`` is their number, lines times payments times reviews, each at least
    one, and ``payment_value`` their sum, which repeats every payment once for
    each line and review.
    """
    orders = distinct_rows(t.orders.select("order_id", "order_status", "order_purchase_timestamp"), "shop_orders")
    lines = items(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    scores = reviews(t, "review_score").groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"))
    one = F.lit(1).cast("long")
    repeats = F.coalesce("lines", one) * F.coalesce("reviews", one)
    return (orders.join(lines, "order_id", "left").join(order_payment_totals(t), "order_id", "left").join(scores, "order_id", "left")
            .select("order_id", "order_status", month_key("order_purchase_timestamp").alias("order_month"),
                    (repeats * F.coalesce("payment_rows", one)).alias("rows"),
                    (F.col("paid") * repeats.cast("decimal(12,0)")).alias("payment_value")))


def delivered_rows(master: DataFrame) -> DataFrame:
    """Master rows whose status is exactly 'delivered' (the analysis script's filter)."""
    return master.filter(F.col("order_status") == "delivered")


def write_master(t: Tables, path: str) -> DataFrame:
    """Write the master table to ``path``/master and its delivered subset to ``path``/delivered.

    Returns the written master, read back, so later steps reuse the stored rows
    instead of recomputing the joins.
    """
    spark = t.spark
    master_path, delivered_path = f"{path}/master", f"{path}/delivered"
    master_table(t).write.mode("overwrite").parquet(master_path)
    stored = spark.read.parquet(master_path)
    delivered_rows(stored).write.mode("overwrite").parquet(delivered_path)
    return stored


def master_row_counts(master: DataFrame) -> DataFrame:
    """Rows and distinct orders of the master table and of its delivered subset.

    ``master`` holds the master rows, or one row per order with their number in ``rows``.
    """
    delivered = F.col("order_status") == "delivered"
    per_order = master.groupBy("order_id").agg(
        F.sum("rows" if "rows" in master.columns else F.lit(1)).alias("rows"), F.max(delivered.cast("int")).alias("is_delivered"))
    return per_order.agg(
        F.sum("rows").cast("long").alias("master_rows"),
        F.sum(F.col("rows") * F.coalesce("is_delivered", F.lit(0))).cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("master_orders"),
        F.count_if(F.col("is_delivered") == 1).alias("delivered_orders")).select(
        F.coalesce("master_rows", F.lit(0)).alias("master_rows"),
        F.coalesce("delivered_rows", F.lit(0)).alias("delivered_rows"), "master_orders", "delivered_orders")


def monthly_revenue_master(delivered: DataFrame) -> DataFrame:
    """Monthly payment sum over delivered master rows, or over their totals per order; fan-out kept, not rounded."""
    return (delivered.filter(F.col("order_month").isNotNull()).groupBy("order_month")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(18,2)").alias("payment_value"))
            .orderBy("order_month"))


def top_categories_master(delivered: DataFrame, n: int = 10) -> DataFrame:
    """Top-n categories by payment sum over delivered master rows (null category left out)."""
    return (delivered.filter(F.col("product_category_name").isNotNull())
            .groupBy(F.col("product_category_name").alias("category"))
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), "category").limit(n))


def review_score_distribution(delivered: DataFrame) -> DataFrame:
    """Delivered master rows and distinct orders per non-null review score."""
    return (delivered.filter(F.col("review_score").isNotNull()).groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("distinct_orders"))
            .orderBy("review_score"))
