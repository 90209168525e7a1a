"""Churn: 90-day inactivity flags, rates, rate history, value at stake, master labels,
and the spread of days between repeat purchases that a churn window should cover.

The database variant compares calendar dates against the latest delivered
purchase (no day added); the analysis-script variant compares full timestamps
against the RFM snapshot (latest purchase + 1 day) minus 90 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days, percent, round_half_up
from shoplens.operators.ranking import with_previous
from shoplens.plans.common import accounts, delivered_orders, order_payment_totals, snapshot_value
from shoplens.sources.tables import Tables

PERSON = "customer_unique_id"
MONEY = "decimal(18,2)"


def _person_last_purchase(t: Tables, *group: str) -> DataFrame:
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp")
    joined = o.join(accounts(t, PERSON, *group), "customer_id")
    return joined.groupBy(PERSON, *group).agg(F.max("order_purchase_timestamp").alias("last_purchase"))


def _days_to_snapshot(df: DataFrame) -> DataFrame:
    snap = snapshot_value(df, "last_purchase")
    return df.withColumn("days_since_purchase", calendar_days(F.col("last_purchase"), snap).cast("int"))


def churn_flags(t: Tables, days: int = 90) -> DataFrame:
    """Per paying person: last purchase, orders, lifetime value, days since purchase, churn status."""
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp")
    paid = (o.join(accounts(t, PERSON), "customer_id")
            .join(order_payment_totals(t).select("order_id", "paid"), "order_id"))
    per_person = paid.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("paid"), 2).cast(MONEY).alias("lifetime_value"))
    flagged = _days_to_snapshot(per_person)
    status = F.when(F.col("days_since_purchase") > days, "Churned").otherwise("Active")
    return (flagged.select(PERSON, "last_purchase", "total_orders", "lifetime_value",
                           "days_since_purchase", status.alias("churn_status"))
            .orderBy(F.desc_nulls_last("days_since_purchase"), PERSON))


def churn_rate(t: Tables, days: int = 90) -> DataFrame:
    """Churned persons, persons with a delivered order, and the churn percent."""
    flagged = _days_to_snapshot(_person_last_purchase(t))
    agg = flagged.agg(F.count_if(F.col("days_since_purchase") > days).alias("churned"),
                      F.count(F.lit(1)).alias("total_customers"))
    return agg.select("churned", "total_customers",
                      round_half_up(F.col("churned") * F.lit(100).cast("decimal(3,0)")
                                    / F.nullif(F.col("total_customers"), F.lit(0)), 1).alias("churn_rate_pct"))


def churn_rate_by_state(t: Tables, days: int = 90) -> DataFrame:
    """Churn per state; a person counts once in each state where it has delivered orders."""
    flagged = _days_to_snapshot(_person_last_purchase(t, "customer_state"))
    agg = flagged.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("days_since_purchase") > days).alias("churned"))
    return (agg.select("customer_state", "total_customers", "churned",
                       round_half_up(F.col("churned") * F.lit(100).cast("decimal(3,0)")
                                     / F.col("total_customers"), 1).alias("churn_rate_pct"))
            .orderBy(F.desc("churn_rate_pct"), F.asc_nulls_first("customer_state")))


def churn_value_by_status(flags: DataFrame) -> DataFrame:
    """Persons, orders and lifetime value of churned versus active paying persons."""
    agg = flags.groupBy("churn_status").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_orders").cast("long").alias("orders"),
        F.sum("lifetime_value").cast(MONEY).alias("lifetime_value"),
        F.avg(F.col("lifetime_value").cast("double")).alias("avg_lifetime_value"))
    # At most two rows: the share's window spans a bounded frame.
    return (agg.withColumn("pct_of_value", percent("lifetime_value", F.sum("lifetime_value").over(Window.partitionBy())))
            .orderBy("churn_status"))


def with_churn_label(persons: DataFrame, days: int = 90) -> DataFrame:
    """Add ``churned`` (0 or 1) to master RFM persons: last purchase earlier than snapshot minus ``days``."""
    cutoff = F.col("snapshot") - F.make_dt_interval(F.lit(days))
    return persons.withColumn("churned", (F.col("last_purchase") < cutoff).cast("int"))


def churn_labels_master(scores: DataFrame, days: int = 90) -> DataFrame:
    """The label of each scored master person, with what it rests on and the segment."""
    return with_churn_label(scores, days).select(PERSON, "last_purchase", "recency", "segment", "churned")


def churn_summary(labels: DataFrame) -> DataFrame:
    """Churn rate (fraction), churned and active persons."""
    return labels.agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                      F.count_if(F.col("churned") == 1).alias("churned"),
                      F.count_if(F.col("churned") == 0).alias("active"))


def churn_rate_history(t: Tables, days: int = 90) -> DataFrame:
    """The churn rate at the start of every month, over persons who had bought by then.

    At cut c (a month's first day, 00:00) a person is active when some purchase
    falls on a date in [c - 1 - days, c - 1]; churned = bought before c but not
    active. Each distinct (person, purchase date) is expanded to the few cuts
    whose window holds it (at most four), so no per-person window is needed.
    """
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    bought = (o.join(accounts(t, PERSON), "customer_id")
              .select(PERSON, F.to_date("order_purchase_timestamp").alias("d")).distinct())
    span = bought.agg(F.add_months(F.trunc(F.min("d"), "month"), 1).alias("first_cut"),
                      F.add_months(F.trunc(F.max("d"), "month"), 1).alias("last_cut"))
    cuts = span.select(F.explode(F.sequence("first_cut", "last_cut", F.expr("INTERVAL 1 MONTH"))).alias("cut"))
    first = bought.groupBy(PERSON).agg(F.min("d").alias("first_d"))
    newcomers = (first.groupBy(F.add_months(F.trunc("first_d", "month"), 1).alias("cut"))
                 .agg(F.count(F.lit(1)).alias("new")))
    next_cut = F.add_months(F.trunc("d", "month"), 1)
    window_cuts = F.sequence(next_cut, F.greatest(next_cut, F.trunc(F.date_add("d", days + 1), "month")), F.expr("INTERVAL 1 MONTH"))
    active = (bought.select(PERSON, F.explode(window_cuts).alias("cut"))
              .filter(F.col("cut") <= F.date_add("d", days + 1)).distinct()
              .groupBy("cut").agg(F.count(F.lit(1)).alias("active")))
    # One row per month from here on: windows over months are small.
    by_month = Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (cuts.join(F.broadcast(newcomers), "cut", "left").join(F.broadcast(active), "cut", "left")
           .withColumn("customers", F.sum(F.coalesce("new", F.lit(0))).over(by_month).cast("long"))
           .withColumn("churned", (F.col("customers") - F.coalesce("active", F.lit(0))).cast("long")))
    return (out.select(F.date_format("cut", "yyyy-MM").alias("snapshot_month"), "customers", "churned",
                       percent("churned", "customers").alias("churn_rate_pct"))
            .orderBy("snapshot_month"))


# Buckets of days between consecutive purchases: (label, first day, last day; None = open).
GAP_BUCKETS = (("same day", 0, 0), ("1-7 days", 1, 7), ("8-30 days", 8, 30), ("31-60 days", 31, 60),
               ("61-90 days", 61, 90), ("91-180 days", 91, 180), ("181-365 days", 181, 365),
               ("366+ days", 366, None))


def _gap_bucket(days: F.Column) -> F.Column:
    """Index into GAP_BUCKETS of a non-negative day count."""
    index = None
    for i, (_, _, last) in enumerate(GAP_BUCKETS):
        if last is None:
            return index.otherwise(i)
        index = F.when(days <= last, i) if index is None else index.when(days <= last, i)
    return index


def repeat_purchase_interval(t: Tables) -> DataFrame:
    """How many calendar days pass between a person's consecutive delivered purchases.

    Every delivered order after a person's first adds one interval: the calendar
    days since the person's previous order (same moment broken by order id). The
    share of intervals within 90 days tells how much repeat buying a 90-day
    churn window covers.

    Consecutive orders are found without a window per person (a person holding
    a third of all orders would be one task): all orders are put in (person, time,
    order) order, and each is compared with the one before it.
    """
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    bought = (o.join(accounts(t, PERSON), "customer_id")
              .select(PERSON, "order_id", F.col("order_purchase_timestamp").alias("_ts")))
    gaps = (with_previous(bought, [PERSON, "_ts", "order_id"], [PERSON, "_ts"])
            .filter(F.col(PERSON) == F.col(f"prev_{PERSON}"))
            .select(calendar_days("prev__ts", "_ts").alias("gap_days")))
    counts = gaps.groupBy(_gap_bucket(F.col("gap_days")).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    grid = t.spark.createDataFrame([(i, label, first, last) for i, (label, first, last) in enumerate(GAP_BUCKETS)],
                                   "bucket int, gap_bucket string, min_days int, max_days int")
    # One row per bucket (eight): the windows below span a fixed, tiny frame.
    every = Window.partitionBy()
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hundred = F.lit(100).cast("decimal(3,0)")
    table = grid.join(counts, "bucket", "left").withColumn("intervals", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.nullif(F.sum("intervals").over(every), F.lit(0))
    return (table.select("bucket", "gap_bucket", "min_days", "max_days", "intervals",
                         round_half_up(F.col("intervals") * hundred / total, 2).alias("pct_of_intervals"),
                         round_half_up(F.sum("intervals").over(upto) * hundred / total, 2).alias("cumulative_pct"))
            .orderBy("bucket").drop("bucket"))
