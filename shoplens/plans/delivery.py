"""Delivery and satisfaction: delivery days by state, lateness buckets, score slope, histograms.

Review rows fan an order out (an order with two reviews weighs twice), so the
database-style analyses first reduce reviews to per-order sums and counts and
join those once per order — the same weighted means without shuffling the
row-level join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days, percent, round_half_up
from shoplens.plans.common import accounts, delivered_orders, items, reviews, snapshot_value
from shoplens.sources.tables import Tables

DELIVERED_AT = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
BOUGHT = "order_purchase_timestamp"

# Lateness bucket labels (the dash is U+2013) with their upper bounds in days late.
LATENESS_BUCKETS = (("On Time / Early", 0), ("1–7 Days Late", 7), ("8–14 Days Late", 14))
LAST_BUCKET = "15+ Days Late"


def _review_totals(t: Tables) -> DataFrame:
    """Per reviewed order: review rows, sum and count of non-null scores."""
    return (reviews(t, "review_score").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.sum("review_score").alias("score_sum"),
                 F.count("review_score").alias("scores")))


def _exact_mean(total: F.Column, count: F.Column, digits: int) -> F.Column:
    """Round total / count halves away from zero, computed in decimal (no float tie errors)."""
    return F.round(total.cast("decimal(20,0)") / F.nullif(count, F.lit(0)), digits).cast("double")


def delivery_by_state(t: Tables) -> DataFrame:
    """Per state: mean calendar delivery days and mean review score over reviewed delivered orders."""
    o = delivered_orders(t, "customer_id", BOUGHT, DELIVERED_AT, require=(DELIVERED_AT,))
    per_order = (o.join(accounts(t, "customer_state"), "customer_id")
                 .join(_review_totals(t), "order_id")
                 .withColumn("_days", calendar_days(BOUGHT, DELIVERED_AT)))
    agg = per_order.groupBy("customer_state").agg(
        F.sum(F.col("_days") * F.col("review_rows")).alias("_day_sum"),
        F.sum(F.when(F.col("_days").isNotNull(), F.col("review_rows"))).alias("_day_rows"),
        F.sum("score_sum").alias("_score_sum"), F.sum("scores").alias("_scores"),
        F.count(F.lit(1)).alias("total_orders"))
    return (agg.select("customer_state",
                       _exact_mean(F.col("_day_sum"), F.col("_day_rows"), 1).alias("avg_delivery_days"),
                       _exact_mean(F.col("_score_sum"), F.col("_scores"), 2).alias("avg_review_score"),
                       "total_orders")
            .orderBy(F.desc_nulls_last("avg_delivery_days"), F.asc_nulls_first("customer_state")))


def late_delivery_by_state(t: Tables) -> DataFrame:
    """Per state: delivered orders with a promised date, the share delivered after it, and the
    mean review score of late and of on-time orders (review rows weigh as in delivery_by_state)."""
    late = F.col("late") > 0
    per_order = (_late_orders(t, "customer_id").join(accounts(t, "customer_state"), "customer_id")
                 .join(_review_totals(t), "order_id", "left"))
    agg = per_order.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("score_sum"))).alias("_late_s"), F.sum(F.when(late, F.col("scores"))).alias("_late_n"),
        F.sum(F.when(~late, F.col("score_sum"))).alias("_ok_s"), F.sum(F.when(~late, F.col("scores"))).alias("_ok_n"))
    return (agg.select("customer_state", "delivered_orders", "late_orders",
                       round_half_up(F.col("late_orders") * F.lit(100).cast("decimal(3,0)")
                                     / F.col("delivered_orders"), 1).alias("late_pct"),
                       _exact_mean(F.col("_late_s"), F.col("_late_n"), 2).alias("avg_review_late"),
                       _exact_mean(F.col("_ok_s"), F.col("_ok_n"), 2).alias("avg_review_on_time"))
            .orderBy(F.desc("late_pct"), F.asc_nulls_first("customer_state")))


def seller_delivery_performance(t: Tables) -> DataFrame:
    """Per seller: delivered orders with a promised date that hold one of its lines, the late
    share, and the mean review score of those orders (to find the sellers behind late deliveries).

    Seller and order meet as distinct (order, seller) pairs joined on the order id,
    and only then group by seller with map-side partial counts: a seller with a
    large share of all lines never becomes one join key.
    """
    late = F.col("late") > 0
    pairs = t.items.select("order_id", "seller_id").repartition("order_id").distinct()
    per_order = _late_orders(t).join(_review_totals(t), "order_id", "left")
    agg = (pairs.join(per_order, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"),
        F.sum("score_sum").alias("_s"), F.sum("scores").alias("_n")))
    sellers = t.sellers.select("seller_id", "seller_state")
    return (agg.join(sellers, "seller_id", "left")
            .select("seller_id", "seller_state", "delivered_orders", "late_orders",
                    round_half_up(F.col("late_orders") * F.lit(100).cast("decimal(3,0)")
                                  / F.col("delivered_orders"), 1).alias("late_pct"),
                    _exact_mean(F.col("_s"), F.col("_n"), 2).alias("avg_review_score"))
            .orderBy(F.desc("late_pct"), F.desc("delivered_orders"), F.asc_nulls_first("seller_id")))


def _late_orders(t: Tables, *columns: str) -> DataFrame:
    o = delivered_orders(t, DELIVERED_AT, PROMISED, *columns, require=(DELIVERED_AT, PROMISED))
    return o.select("order_id", *columns, calendar_days(PROMISED, DELIVERED_AT).alias("late"))


def lateness_bucket(late: F.Column) -> F.Column:
    label = None
    for name, upper in LATENESS_BUCKETS:
        label = (F.when(late <= upper, name) if label is None else label.when(late <= upper, name))
    return label.otherwise(LAST_BUCKET)


def late_delivery_buckets(t: Tables) -> DataFrame:
    """Reviewed delivered orders per lateness bucket: review rows and mean review score."""
    per_order = _late_orders(t).join(_review_totals(t), "order_id")
    agg = per_order.groupBy(lateness_bucket(F.col("late")).alias("delivery_bucket")).agg(
        F.sum("review_rows").cast("long").alias("orders"),
        F.sum("score_sum").alias("_s"), F.sum("scores").alias("_n"))
    return (agg.select("delivery_bucket", "orders",
                       _exact_mean(F.col("_s"), F.col("_n"), 2).alias("avg_review_score"))
            .orderBy(F.asc_nulls_first("avg_review_score"), "delivery_bucket"))


def late_review_slope(t: Tables) -> DataFrame:
    """Least-squares review score per week late over late, scored review rows."""
    rows = (_late_orders(t).filter(F.col("late") > 0)
            .join(reviews(t, "review_score").filter(F.col("review_score").isNotNull()), "order_id")
            .select(F.col("review_score").cast("double").alias("y"), (F.col("late") / 7.0).alias("x")))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.regr_slope("y", "x").alias("slope_per_week"),
                    F.regr_intercept("y", "x").alias("intercept"))


def _scored_delivery_rows(delivered: DataFrame, lo: int = 0, hi: int = 60) -> DataFrame:
    return (delivered.filter(F.col("delivery_days").between(lo, hi) & F.col("review_score").between(1, 5))
            .select("review_score", "delivery_days"))


def delivery_days_histogram(delivered: DataFrame, bins: int = 20, lo: int = 0, hi: int = 60) -> DataFrame:
    """Per review score, a density histogram of delivery days over that score's own range.

    Bin of x = floor((x - min) * bins / (max - min)), the maximum in the last bin;
    a score whose values are all equal gets the range value +/- 0.5.
    """
    # At most one row per score and day, so that a score's days fit one row.
    days = (_scored_delivery_rows(delivered, lo, hi).groupBy("review_score", "delivery_days")
            .agg(F.count(F.lit(1)).alias("n")))
    scores = days.groupBy("review_score").agg(
        F.min("delivery_days").cast("double").alias("_min"), F.max("delivery_days").cast("double").alias("_max"),
        F.sum("n").alias("_rows"), F.collect_list(F.struct("delivery_days", "n")).alias("_days"))
    spread = F.when(F.col("_min") == F.col("_max"), 0.5).otherwise(0.0)
    grid = scores.select("review_score", "_rows", "_days", (F.col("_min") - spread).alias("_lo"),
                         (F.col("_max") + spread).alias("_hi"), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))

    def bin_of(day: F.Column) -> F.Column:
        return F.least(F.floor((day - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1))

    inside = F.filter("_days", lambda d: bin_of(d["delivery_days"]) == F.col("bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    left = F.col("_lo") + F.col("bin") * width
    right = F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * width)
    return (grid.select("review_score", "bin", left.alias("left"), right.alias("right"),
                        F.aggregate(inside, F.lit(0).cast("long"), lambda total, d: total + d["n"]).alias("n"), "_rows")
            .withColumn("density", F.col("n") / (F.col("_rows") * (F.col("right") - F.col("left"))))
            .drop("_rows").orderBy("review_score", "bin"))


def delivery_days_by_review_score(delivered: DataFrame, lo: int = 0, hi: int = 60) -> DataFrame:
    """Per review score: rows, mean, min, max and median of delivery days in [lo, hi]."""
    rows = _scored_delivery_rows(delivered, lo, hi)
    # Exact median: a per-value count map, bounded by the hi - lo + 1 possible values.
    return (rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("delivery_days").alias("avg_delivery_days"),
        F.min("delivery_days").alias("min_days"), F.max("delivery_days").alias("max_days"),
        F.percentile("delivery_days", 0.5).alias("median_days"))
        .orderBy("review_score"))


def approx_delivery_days_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per state: orders and approximate median / 90th percentile of calendar delivery days."""
    o = delivered_orders(t, "customer_id", BOUGHT, DELIVERED_AT, require=(BOUGHT, DELIVERED_AT))
    days = (o.join(accounts(t, "customer_state"), "customer_id")
            .select("customer_state", calendar_days(BOUGHT, DELIVERED_AT).alias("d")))
    q = days.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q"))
    return (q.select("customer_state", "orders", F.col("_q")[0].cast("int").alias("median_days"),
                     F.col("_q")[1].cast("int").alias("p90_days"))
            .orderBy(F.asc_nulls_first("customer_state")))


def first_delivery_retention(t: Tables, days: int = 90) -> DataFrame:
    """Per lateness bucket of persons' first orders: persons, and those who bought again within ``days`` days of the delivery.

    Persons whose first order lacks a delivery or promised date, or was delivered too
    recently to tell, are left out. Every order is compared with its person's first
    one only.
    """
    person = "customer_unique_id"
    o = (delivered_orders(t, "customer_id", BOUGHT, DELIVERED_AT, PROMISED, require=(BOUGHT,)).join(accounts(t, person), "customer_id")
         .select(person, "order_id", BOUGHT, DELIVERED_AT, PROMISED))
    window = F.make_dt_interval(F.lit(days))
    first = (o.groupBy(person).agg(F.min(F.struct(BOUGHT, "order_id", DELIVERED_AT, PROMISED)).alias("first"))
             .select(F.col(person).alias("who"), "first.order_id", F.col(f"first.{DELIVERED_AT}").alias("came"), F.col(f"first.{PROMISED}").alias("promised"))
             .withColumnRenamed("order_id", "first_id")
             .filter(F.col("came").isNotNull() & F.col("promised").isNotNull())
             .filter(F.col("came") <= snapshot_value(o, BOUGHT) - window))
    again = (F.col("order_id") != F.col("first_id")) & (F.col(BOUGHT) > F.col("came")) & (F.col(BOUGHT) <= F.col("came") + window)
    persons = (o.join(first, F.col(person) == F.col("who")).groupBy("who", lateness_bucket(calendar_days("promised", "came")).alias("delivery_bucket"))
               .agg(F.max(again).alias("again")))
    return (persons.groupBy("delivery_bucket").agg(F.count("*").alias("customers"), F.count_if("again").alias("returned"))
            .select("delivery_bucket", "customers", "returned", percent("returned", "customers").alias("return_pct")).orderBy("delivery_bucket"))
