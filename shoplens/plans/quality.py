"""Data-quality audits of the exports: null counts, statuses, date ranges, repeats, links.

Audits that describe the business count each order once (exact repeats
dropped); load reports (``table_profile``, ``repeated_row_audit``) count rows
as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days, elapsed_days, is_delivered, percent, round_half_up
from shoplens.sources.tables import ROW_KEYS, SCHEMAS, TABLE_NAMES, Tables, distinct_rows

ORDER_TIME = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def _orders(t: Tables, *columns: str) -> DataFrame:
    """Each order once, with ``columns``."""
    return distinct_rows(t.orders.select("order_id", *columns), "shop_orders")


def order_null_audit(t: Tables) -> DataFrame:
    """Orders and the orders missing status, purchase time and delivery time."""
    o = _orders(t, "order_status", ORDER_TIME, DELIVERED_AT)
    agg = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status").isNull()).alias("null_status"),
        F.count_if(F.col(ORDER_TIME).isNull()).alias("null_purchase_date"),
        F.count_if(F.col(DELIVERED_AT).isNull()).alias("null_delivery_date"))
    return agg.select(
        "total_orders", "null_status", "null_purchase_date", "null_delivery_date",
        round_half_up(F.col("null_delivery_date") * F.lit(100).cast("decimal(3,0)")
                      / F.nullif(F.col("total_orders"), F.lit(0)), 2).alias("pct_missing_delivery"))


def order_status_share(t: Tables) -> DataFrame:
    """Orders per status (letter case folded to lower) and each status's percent of all orders."""
    o = _orders(t, "order_status").select(F.lower("order_status").alias("order_status"))
    counts = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    everything = Window.partitionBy()
    return (counts.select(
        "order_status", "order_count",
        round_half_up(F.col("order_count") * F.lit(100).cast("decimal(3,0)")
                      / F.sum("order_count").over(everything), 2).alias("pct_share"))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("order_status")))


def order_date_range(t: Tables) -> DataFrame:
    """Earliest and latest purchase time and the calendar days between them."""
    agg = t.orders.agg(F.min(ORDER_TIME).alias("earliest_order"), F.max(ORDER_TIME).alias("latest_order"))
    return agg.select("earliest_order", "latest_order",
                      calendar_days("earliest_order", "latest_order").cast("int").alias("days_covered"))


def order_first_last_date(t: Tables) -> DataFrame:
    """Dates of the first and the last purchase."""
    agg = t.orders.agg(F.min(ORDER_TIME).alias("a"), F.max(ORDER_TIME).alias("b"))
    return agg.select(F.to_date("a").alias("first_date"), F.to_date("b").alias("last_date"))


def order_status_counts(t: Tables) -> DataFrame:
    """Frequency of each exact, non-null status value."""
    return (_orders(t, "order_status").filter(F.col("order_status").isNotNull())
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), "order_status"))


def _null_profile_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, row_count, null_count) of every column in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(columns))
    return wide.selectExpr("_rows AS row_count",
                           f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")


def order_column_null_profile(t: Tables) -> DataFrame:
    """Null count of every orders column, in schema order."""
    cols = SCHEMAS["shop_orders"].fieldNames()
    prof = _null_profile_long(distinct_rows(t.orders.select(*cols), "shop_orders"), cols)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return prof.orderBy(order).select("column_name", F.col("null_count").cast("long"))


def table_null_profile(t: Tables) -> DataFrame:
    """Null counts and shares of every column of all eight exports (repeats once)."""
    parts = []
    for name in TABLE_NAMES:
        cols = SCHEMAS[name].fieldNames()
        prof = _null_profile_long(distinct_rows(t.table(name), name), cols)
        parts.append(prof.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("row_count").cast("long").alias("row_count"),
                                 F.col("null_count").cast("long").alias("null_count")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_pct", percent("null_count", "row_count"))


_PROFILED = ("shop_customers", "shop_orders", "shop_order_items", "shop_products",
             "shop_reviews", "shop_payments")


def table_profile(t: Tables, names: tuple[str, ...] = _PROFILED) -> DataFrame:
    """Rows as stored and schema columns of each analysed export."""
    parts = [t.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.col("row_count").cast("long"),
                     F.lit(len(t.table(n).columns)).cast("int").alias("column_count"))
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def repeated_row_audit(t: Tables) -> DataFrame:
    """Per export: rows, whole-row distinct rows, repeats, first-column values and repeated values.

    This is the audit that checks the key promise, so it compares whole rows
    instead of trusting the key. Two aggregations: whole rows, then first column.
    """
    parts = []
    for name in TABLE_NAMES:
        df = t.table(name)
        key = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_distinct"),
                                        F.sum("_copies").alias("_stored"))
        summary = per_key.agg(
            F.coalesce(F.sum("_stored"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(key).alias("key_values"),
            F.count_if(F.col(key).isNotNull() & (F.col("_distinct") >= 2)).alias("keys_repeated"))
        parts.append(summary.select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            F.col("key_values").cast("long"), F.col("keys_repeated").cast("long")))
    return reduce(DataFrame.unionByName, parts)


# The links checked between exports: (child table, child column, parent table, parent column).
LINKS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_products", "product_category_name", "shop_category_names", "product_category_name"),
)


def referential_integrity_audit(t: Tables) -> DataFrame:
    """Per link: child rows with a key, rows whose key has no parent, and those distinct keys."""
    parts = []
    for child, ccol, parent, pcol in LINKS:
        # Child rows are first counted per key (map-side partial counts), so a hot
        # key such as a bestseller product is one row when it meets the parents.
        projected = t.table(child).select(*dict.fromkeys(ROW_KEYS[child] + (ccol,)))
        keys = (distinct_rows(projected, child).select(F.col(ccol).alias("_k")).filter(F.col("_k").isNotNull())
                .groupBy("_k").agg(F.count(F.lit(1)).alias("_rows")))
        parents = (t.table(parent).select(F.col(pcol).alias("_k")).filter(F.col("_k").isNotNull())
                   .distinct().withColumn("_found", F.lit(True)))
        joined = keys.join(parents, "_k", "left")
        missing = F.col("_found").isNull()
        summary = joined.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
                             F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
                             F.count_if(missing).alias("orphan_keys"))
        parts.append(summary.select(F.lit(f"{child}.{ccol}").alias("child"),
                                    F.lit(f"{parent}.{pcol}").alias("parent"),
                                    F.col("child_rows").cast("long"), F.col("orphan_rows").cast("long"),
                                    F.col("orphan_keys").cast("long")))
    return reduce(DataFrame.unionByName, parts)


ANOMALY_CHECKS = ("delivered_before_purchase", "delivered_without_date", "date_without_delivered",
                  "approved_before_purchase", "null_purchase_time")


def anomaly_rows(t: Tables) -> DataFrame:
    """(order_id, check_name) for every failed date/status check; an order may fail several."""
    o = _orders(t, "order_status", ORDER_TIME, "order_approved_at", DELIVERED_AT)
    bought, delivered_at, approved = F.col(ORDER_TIME), F.col(DELIVERED_AT), F.col("order_approved_at")
    delivered = F.coalesce(is_delivered("order_status"), F.lit(False))
    checks = [
        F.when(delivered_at < bought, F.lit(ANOMALY_CHECKS[0])),
        F.when(delivered & delivered_at.isNull(), F.lit(ANOMALY_CHECKS[1])),
        F.when(delivered_at.isNotNull() & ~delivered, F.lit(ANOMALY_CHECKS[2])),
        F.when(approved < bought, F.lit(ANOMALY_CHECKS[3])),
        F.when(bought.isNull(), F.lit(ANOMALY_CHECKS[4])),
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (o.select("order_id", "order_status", ORDER_TIME, "order_approved_at", DELIVERED_AT,
                     F.explode(failed).alias("check_name")))


def delivery_date_anomalies(t: Tables, audit_path: str) -> DataFrame:
    """Counts of orders failing each date/status check; the failing orders are written to ``audit_path``."""
    anomaly_rows(t).write.mode("overwrite").parquet(audit_path)
    failed = t.spark.read.parquet(audit_path)
    per_check = failed.groupBy("check_name").agg(F.count_distinct("order_id").alias("orders"))
    checks = t.spark.createDataFrame([(c, i) for i, c in enumerate(ANOMALY_CHECKS)], "check_name string, _pos int")
    total = _orders(t).agg(F.count(F.lit(1))).scalar()
    return (checks.join(per_check, "check_name", "left")
            .select("check_name", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    total.alias("_total"), "_pos")
            .withColumn("pct_of_orders", percent("orders", "_total"))
            .orderBy("_pos").drop("_total", "_pos"))


def order_delivery_times(t: Tables) -> DataFrame:
    """Per delivered-dated order: calendar and elapsed delivery days, and days late."""
    o = _orders(t, "order_status", ORDER_TIME, DELIVERED_AT, "order_estimated_delivery_date").filter(F.col(DELIVERED_AT).isNotNull())
    late = calendar_days("order_estimated_delivery_date", DELIVERED_AT)
    return o.select("order_id", "order_status",
                    calendar_days(ORDER_TIME, DELIVERED_AT).cast("int").alias("calendar_days"),
                    elapsed_days(ORDER_TIME, DELIVERED_AT).alias("elapsed_days"),
                    late.cast("int").alias("days_late"), (late > 0).alias("is_late"))
