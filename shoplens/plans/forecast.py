"""Forecast which persons won't buy in the next 90 days, from what was known before.

A person stands at a moment with the orders placed until then. The forecast for a
moment is learnt from all persons as they stood one window earlier and from what
they did until that moment, so nothing later can leak into it. Beside the numbers
that are returned, the model sees how long a person has been buying and how often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import elapsed_days, money_sum
from shoplens.operators.curves import roc_auc
from shoplens.plans.common import accounts, delivered_orders, order_payment_totals
from shoplens.plans.models import fit_forest, score
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import Tables

PERSON = "customer_unique_id"
FEATURES = ("recency", "frequency", "monetary", "age", "pace")


def person_orders(t: Tables) -> DataFrame:
    """(person, bought, paid) of every delivered order with a purchase time."""
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp", require=("order_purchase_timestamp",))
    return (o.join(accounts(t, PERSON), "customer_id").join(order_payment_totals(t).select("order_id", "paid"), "order_id", "left")
            .select(PERSON, F.col("order_purchase_timestamp").alias("bought"), "paid"))


def standing(orders: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Persons with an order before ``at``: the features from these orders, and whether the next ``days`` days bring none."""
    moment = F.lit(at).cast("timestamp_ntz")
    before = F.col("bought") < moment
    known = (orders.filter(F.col("bought") < moment + F.make_dt_interval(F.lit(days))).groupBy(PERSON).agg(
        F.max(F.when(before, F.col("bought"))).alias("last"), F.min(F.when(before, F.col("bought"))).alias("first"),
        F.count_if(before).alias("frequency"), F.coalesce(money_sum(F.when(before, F.col("paid"))), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
        F.min(F.when(before, 1).otherwise(0)).alias("churned")).filter(F.col("last").isNotNull()))
    age = elapsed_days("first", moment)
    return known.select(PERSON, elapsed_days("last", moment).alias("recency"), "frequency", "monetary", age.alias("age"),
                        (F.col("frequency") / (age + 30)).alias("pace"), "churned")


def forecast(orders: DataFrame, at: dt.datetime, days: int = 90, seed: int = 42) -> DataFrame:
    """``standing`` at a moment with ``churn_probability``; null if nobody had bought one window earlier."""
    persons = standing(orders, at, days).checkpoint(eager=True)
    past = standing(orders, at - dt.timedelta(days=days), days).withColumn("is_test", F.lit(False)).checkpoint(eager=True)
    least, most = past.agg(F.min("churned"), F.max("churned")).first()
    if least == most:  # nobody, or all did the same
        return persons.withColumn("churn_probability", F.lit(most).cast("double"))
    model = fit_forest(past, FEATURES, trees=50, seed=seed, max_depth=6)
    # A sum over trees in any order: digits beyond the twelfth may differ between runs.
    scored = score(model, persons, FEATURES).select(PERSON, F.round("probability", 12).alias("churn_probability"))
    return persons.join(scored, PERSON)


def churn_forecast(t: Tables, out_dir: str, days: int = 90, cut: dt.datetime | None = None) -> DataFrame:
    """Forecast as of ``days`` before the snapshot (latest purchase and a day), beside what the persons then did.

    Also writes the forecast's area under the ROC curve (``auc``) and every person's
    forecast for the ``days`` after the snapshot (``next``) below ``out_dir``.
    """
    ensure_checkpoint_dir(t.spark)
    orders = person_orders(t).checkpoint(eager=True)
    columns = (PERSON, "recency", "frequency", "monetary", "churned", "churn_probability")
    latest = orders.agg(F.max("bought")).first()[0] or dt.datetime(1970, 1, 1)
    snapshot = latest + dt.timedelta(days=1)
    now = forecast(orders, cut or snapshot - dt.timedelta(days=days), days).select(*columns).checkpoint(eager=True)
    roc_auc(now.filter(F.col("churn_probability").isNotNull()), "churned", "churn_probability").write.mode("overwrite").parquet(f"{out_dir}/auc")
    forecast(orders, snapshot, days).select(*[c for c in columns if c != "churned"]).write.mode("overwrite").parquet(f"{out_dir}/next")
    return now.orderBy(PERSON)
