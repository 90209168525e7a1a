"""Monthly cohort retention: persons grouped by the month of their first delivered purchase.

Activity is first reduced to distinct (person, month) pairs — at most one row
per person and month, whatever a hot person's order count — and only then
joined to each person's cohort month, so no join key carries a heavy group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import month_index, month_key, round_half_even, round_half_up
from shoplens.plans.common import accounts, delivered_orders, order_payment_totals
from shoplens.sources.tables import Tables

PERSON = "customer_unique_id"


def _cohorts(activity: DataFrame) -> DataFrame:
    """(person, month) pairs -> (cohort_month, period_number, customers)."""
    pairs = activity.select(PERSON, "_month").distinct()
    first = (pairs.filter(F.col("_month").isNotNull()).groupBy(PERSON)
             .agg(F.min("_month").alias("_cohort")))
    joined = pairs.join(first, PERSON)
    return (joined.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("period_number"))
            .agg(F.count(F.lit(1)).alias("customers")))


def _month_label(index: F.Column) -> F.Column:
    """'yyyy-MM' of a year*12+month index."""
    year = F.floor((index - 1) / 12)
    month = index - year * 12
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def cohort_retention(t: Tables) -> DataFrame:
    """Long form: cohort month, months since first purchase, active persons, cohort size, retention %."""
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp")
    activity = (o.join(accounts(t, PERSON), "customer_id")
                .select(PERSON, month_index("order_purchase_timestamp").alias("_month")))
    cohorts = _cohorts(activity)
    # One row per (cohort, period): the per-cohort window runs over a small frame.
    size = F.max(F.when(F.col("period_number") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    return (cohorts.withColumn("cohort_size", size)
            .filter(F.col("cohort_size").isNotNull())
            .select(_month_label(F.col("_cohort")).alias("cohort_month"),
                    F.col("period_number").cast("int"), "customers", "cohort_size",
                    round_half_up(F.col("customers") * F.lit(100).cast("decimal(3,0)") / F.col("cohort_size"), 1)
                    .alias("retention_pct"))
            .orderBy("cohort_month", F.asc_nulls_first("period_number")))


def state_cohort_retention(t: Tables, periods: int = 7) -> DataFrame:
    """Cohort retention in months 0..periods-1, split by the customer state of each person's first purchase."""
    o = delivered_orders(t, "order_id", "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    months = (o.join(accounts(t, PERSON, "customer_state"), "customer_id")
              .groupBy(PERSON, month_index("order_purchase_timestamp").alias("_month"))
              .agg(F.min(F.struct("order_purchase_timestamp", "order_id", "customer_state")).alias("_order")))
    first = months.groupBy(PERSON).agg(F.min("_month").alias("_cohort"), F.min("_order").getField("customer_state").alias("customer_state"))
    cohorts = (months.join(first, PERSON).withColumn("period_number", (F.col("_month") - F.col("_cohort")).cast("int"))
               .filter(F.col("period_number") < periods)
               .groupBy("customer_state", "_cohort", "period_number").agg(F.count(F.lit(1)).alias("customers")))
    # One row per state, cohort and period from here on.
    size = F.max(F.when(F.col("period_number") == 0, F.col("customers"))).over(Window.partitionBy("customer_state", "_cohort"))
    return (cohorts.withColumn("cohort_size", size)
            .select("customer_state", _month_label(F.col("_cohort")).alias("cohort_month"), "period_number", "customers", "cohort_size",
                    round_half_up(F.col("customers") * F.lit(100).cast("decimal(3,0)") / F.col("cohort_size"), 1).alias("retention_pct"))
            .orderBy(F.asc_nulls_first("customer_state"), "cohort_month", "period_number"))


def cohort_revenue_retention(t: Tables, periods: int = 7) -> DataFrame:
    """Revenue of each first-purchase cohort in months 0..periods-1, beside the person counts.

    Orders are first summed per (person, month) — one row per person and month —
    then joined once to the person's cohort month. Revenue is what the delivered
    orders of that month paid (orders without payment rows add nothing);
    revenue_pct is that month's revenue as a percent of the cohort's month 0.
    """
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    per_order = (o.join(accounts(t, PERSON), "customer_id")
                 .join(order_payment_totals(t).select("order_id", "paid"), "order_id", "left"))
    pairs = (per_order.groupBy(PERSON, month_index("order_purchase_timestamp").alias("_month"))
             .agg(F.sum("paid").alias("_paid")))
    first = pairs.groupBy(PERSON).agg(F.min("_month").alias("_cohort"))
    period = F.col("_month") - F.col("_cohort")
    cells = (pairs.join(first, PERSON).filter(period < periods)
             .groupBy("_cohort", period.alias("period_number"))
             .agg(F.count(F.lit(1)).alias("customers"),
                  F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    # One row per (cohort, period): the per-cohort window runs over a small frame.
    base = F.max(F.when(F.col("period_number") == 0, F.col("revenue"))).over(Window.partitionBy("_cohort"))
    return (cells.select(_month_label(F.col("_cohort")).alias("cohort_month"),
                         F.col("period_number").cast("int"), "customers", "revenue",
                         round_half_up(F.col("revenue") * F.lit(100).cast("decimal(3,0)")
                                       / F.nullif(base, F.lit(0)), 1).alias("revenue_pct"))
            .orderBy("cohort_month", "period_number"))


def cohort_retention_matrix(delivered: DataFrame, periods: int = 7) -> DataFrame:
    """Wide form from delivered master rows: share of each cohort active 0..periods-1 months later."""
    rows = delivered.filter(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    cohorts = _cohorts(rows.select(PERSON, month_index("order_purchase_timestamp").alias("_month")))
    size = F.max(F.when(F.col("period_number") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    shares = (cohorts.withColumn("_size", size)
              .filter(F.col("period_number") < periods)
              .withColumn("_share", round_half_even(F.col("customers") / F.col("_size"), 3)))
    wide = (shares.groupBy("_cohort").pivot("period_number", list(range(periods)))
            .agg(F.first("_share")))
    return (wide.select(_month_label(F.col("_cohort")).alias("cohort_month"),
                        *[F.col(str(k)).cast("double").alias(f"p{k}") for k in range(periods)])
            .orderBy("cohort_month"))


__all__ = ["cohort_retention", "cohort_retention_matrix", "cohort_revenue_retention", "month_key"]
