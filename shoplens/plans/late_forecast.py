"""Forecast which open orders will miss their promised date, so that they can be chased before they are late.

An open order is judged by how it stands today: days left until the promised date,
days since the purchase and since the carrier took it over, and what is sent where.
Delivered orders show how such a standing ends: each is taken as it stood on every
fourth day on which it was open and not yet late, so one that was open for long is
seen as often as it would be found on a day picked at random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered, is_open
from shoplens.operators.curves import roc_auc
from shoplens.plans.common import accounts, items, snapshot_value
from shoplens.plans.models import fit_forest, score
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.refresh import EXPORTED, with_updates
from shoplens.sources.tables import Tables, distinct_rows

FEATURES = ("days_left", "age", "at_carrier", "price", "freight", "lines", "crosses_states")


def orders_with_goods(t: Tables) -> DataFrame:
    """Every order with a promised date: its days as dates, and what it holds."""
    goods = (items(t, "price", "freight_value", "seller_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .groupBy("order_id").agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.count("*").alias("lines"),
                                      F.max("seller_state").alias("seller_state")))
    days = {"bought": "order_purchase_timestamp", "handed_over": "order_delivered_carrier_date",
            "delivered": "order_delivered_customer_date", "promised_date": "order_estimated_delivery_date"}
    orders = distinct_rows(t.orders.filter(F.col(days["promised_date"]).isNotNull())
                           .select("order_id", "customer_id", "order_status", *[F.to_date(c).alias(n) for n, c in days.items()]), "shop_orders")
    return (orders.join(accounts(t, "customer_state"), "customer_id", "left").join(goods, "order_id", "left")
            .withColumn("crosses_states", F.col("customer_state") != F.col("seller_state")))


def standing(orders: DataFrame) -> DataFrame:
    """The features of each order on its ``day``; what is unknown counts as -1."""
    features = {"days_left": F.datediff("promised_date", "day"), "age": F.datediff("day", "bought"),
                "at_carrier": F.when(F.col("handed_over") <= F.col("day"), F.datediff("day", "handed_over")),
                **{c: F.col(c) for c in FEATURES[3:]}}
    return orders.withColumns({name: F.coalesce(value.cast("double"), F.lit(-1.0)) for name, value in features.items()})


def past_standings(orders: DataFrame, every: int = 4) -> DataFrame:
    """Delivered orders as they stood on every ``every``-th day before delivery and promised date, with ``late``."""
    first = F.date_add("bought", F.pmod(F.xxhash64("order_id"), F.lit(every)).cast("int"))
    last = F.least(F.date_sub("delivered", 1), F.col("promised_date"))
    known = orders.filter(is_delivered() & F.col("delivered").isNotNull() & F.col("bought").isNotNull())
    days = F.when(first <= last, F.sequence(first, last, F.make_dt_interval(F.lit(every))))
    return standing(known.withColumn("day", F.explode(days))).select(
        F.concat_ws(" ", "order_id", "day").alias("standing"), *FEATURES, (F.col("delivered") > F.col("promised_date")).cast("int").alias("late"), F.lit(False).alias("is_test"))


def outcomes(t: Tables, updates: DataFrame) -> DataFrame:
    """(order_id, status, delivered, today): how each order stands after all updates, and the day of the latest export."""
    current = with_updates(t.orders, updates, "shop_orders")
    return current.select("order_id", F.col("order_status").alias("status_now"), F.to_date("order_delivered_customer_date").alias("delivered_now"),
                          snapshot_value(updates.select(F.to_date(EXPORTED).alias("day")), "day").alias("last_day"))


def late_delivery_forecast(t: Tables, updates: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Open orders promised for today or later, with the chance that they come late and whether they did.

    Today is the day of the latest purchase. ``late`` is null where the outcome isn't
    known: the order was given up, lacks a delivery time, or is still open and not
    overdue. Without a delivered order to learn from ``late_probability`` is null.
    The updates are read for ``late`` only. Also writes the forecast's area under the
    ROC curve to ``<out_dir>/auc``.
    """
    ensure_checkpoint_dir(t.spark)
    orders = orders_with_goods(t).checkpoint(eager=True)
    today = snapshot_value(t.orders.select(F.to_date("order_purchase_timestamp").alias("day")), "day")
    waiting = standing(orders.filter(is_open()).withColumn("day", today).filter("promised_date >= day"))
    past = past_standings(orders).checkpoint(eager=True)
    least, most = past.agg(F.min("late"), F.max("late")).first()
    if least == most:  # no delivered order, or all came out alike
        judged = waiting.select("order_id", "promised_date", F.lit(most).cast("double").alias("late_probability"))
    else:
        model = fit_forest(past, FEATURES, seed=seed, max_depth=8, key="standing", label="late", near=FEATURES)
        scored = score(model, waiting.withColumn("late", F.lit(None).cast("int")), FEATURES, keep=("promised_date",), key="order_id", label="late")
        # A sum over trees in any order: digits beyond the twelfth may differ between runs.
        judged = scored.select("order_id", "promised_date", F.round("probability", 12).alias("late_probability"))
    late = (F.when(F.lower("status_now") == "delivered", F.col("delivered_now") > F.col("promised_date"))
            .when(is_open("status_now") & (F.col("promised_date") < F.col("last_day")), True))
    found = (judged.join(outcomes(t, updates), "order_id").select("order_id", "promised_date", "late_probability", late.cast("int").alias("late"))
             .checkpoint(eager=True))
    roc_auc(found.filter("late IS NOT NULL AND late_probability IS NOT NULL"), "late", "late_probability").write.mode("overwrite").parquet(f"{out_dir}/auc")
    return found.orderBy("order_id")
