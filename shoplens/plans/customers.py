"""Customer analyses at the person level (customer_unique_id joins a person's accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered, round_half_up
from shoplens.plans.common import accounts, delivered_orders, order_payment_totals
from shoplens.sources.tables import Tables, distinct_rows

PERSON = "customer_unique_id"


def purchase_frequency(t: Tables) -> DataFrame:
    """Persons by number of delivered orders, with each number's share of persons."""
    o = delivered_orders(t, "customer_id")
    per_person = (o.join(accounts(t, PERSON), "customer_id").groupBy(PERSON)
                  .agg(F.count(F.lit(1)).alias("order_count")))
    counts = per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))
    # One row per order count: the share's window spans a small frame.
    share = F.col("customers") * F.lit(100).cast("decimal(3,0)") / F.sum("customers").over(Window.partitionBy())
    return (counts.select(F.col("order_count").cast("long"), "customers", round_half_up(share, 2).alias("pct_of_customers"))
            .orderBy("order_count"))


def customer_person_profile(t: Tables) -> DataFrame:
    """Per person: accounts, states, orders, delivered orders, first/last delivered purchase, total paid.

    Orders are reduced to one row per order first and payments to one total per
    order, so the person-level aggregation sees one row per order.
    """
    acc = distinct_rows(t.customers.select(PERSON, "customer_id", "customer_state"), "shop_customers")
    people = acc.groupBy(PERSON).agg(F.count(F.lit(1)).alias("accounts"),
                                     F.count_distinct("customer_state").alias("states"))
    orders = (distinct_rows(t.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
                            "shop_orders")
              .withColumn("_delivered", F.coalesce(is_delivered("order_status"), F.lit(False))))
    paid = order_payment_totals(t).select("order_id", "paid")
    per_order = (orders.join(acc.select("customer_id", PERSON), "customer_id")
                 .join(paid, "order_id", "left"))
    delivered_time = F.when(F.col("_delivered"), F.col("order_purchase_timestamp"))
    activity = per_order.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_delivered").alias("delivered_orders"),
        F.min(delivered_time).alias("first_purchase"), F.max(delivered_time).alias("last_purchase"),
        F.sum(F.when(F.col("_delivered"), F.col("paid"))).alias("_paid"))
    return (people.join(activity, PERSON, "left")
            .select(PERSON, "accounts", "states",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("delivered_orders", F.lit(0)).cast("long").alias("delivered_orders"),
                    "first_purchase", "last_purchase",
                    F.coalesce("_paid", F.lit(0)).cast("decimal(18,2)").alias("total_paid")))
