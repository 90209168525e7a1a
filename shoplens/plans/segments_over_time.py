"""RFM segments of the master rows followed through time: where persons came from and what they did next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered, money_sum, percent
from shoplens.plans.common import accounts
from shoplens.plans.master import delivered_rows, master_table
from shoplens.plans.rfm import MASTER_COLUMNS, PERSON, rfm_master_scores
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.refresh import with_updates
from shoplens.sources.tables import Tables, distinct_rows


def rfm_segment_migration(t: Tables, days: int = 90) -> DataFrame:
    """Persons per segment now and ``days`` days before the snapshot, and each pair's share of the earlier segment.

    The master rows are read once and kept as one row per order. Both scorings work
    on these, each with its own snapshot, edges and ranks. Persons who had not bought
    by then have no earlier segment.
    """
    ensure_checkpoint_dir(t.spark)
    bought = "order_purchase_timestamp"
    orders = (delivered_rows(master_table(t, MASTER_COLUMNS)).filter(F.col(PERSON).isNotNull() & F.col(bought).isNotNull())
              .groupBy(PERSON, "order_id", bought).agg(F.sum("payment_value").alias("payment_value")).checkpoint(eager=True))
    cut = orders.agg(F.max(bought) + F.make_dt_interval(F.lit(1 - days))).scalar()
    now = rfm_master_scores(orders).select(PERSON, F.col("segment").alias("segment_now"))
    before = rfm_master_scores(orders.filter(F.col(bought) < cut)).select(PERSON, F.col("segment").alias("segment_before"))
    moves = now.join(before, PERSON, "left").groupBy("segment_before", "segment_now").agg(F.count("*").alias("customers"))
    # At most one row per pair of segments.
    share = percent("customers", F.sum("customers").over(Window.partitionBy("segment_before")))
    return moves.select("segment_before", "segment_now", "customers", share.alias("pct_of_before")).orderBy("segment_before", "segment_now")


def winback_outcome(t: Tables, order_updates: DataFrame, payment_updates: DataFrame) -> DataFrame:
    """Per segment: persons, those with a delivered order that is new since the export, and what they spent on these.

    A new order counts as its latest update shows it, with its current payments.
    """
    segments = rfm_master_scores(delivered_rows(master_table(t, MASTER_COLUMNS))).select(PERSON, "segment")
    new = (with_updates(t.orders.filter("false"), order_updates, "shop_orders").filter(is_delivered()).select("order_id", "customer_id")
           .join(t.orders.select("order_id"), "order_id", "left_anti"))
    payments = with_updates(t.payments.join(new.select("order_id"), "order_id", "left_semi"), payment_updates, "shop_payments")
    spent = (new.join(distinct_rows(payments.select("order_id", "payment_sequential", "payment_value"), "shop_payments")
                      .groupBy("order_id").agg(money_sum().alias("paid")), "order_id", "left")
             .join(accounts(t, PERSON), "customer_id").groupBy(PERSON).agg(F.count("*").alias("orders"), money_sum("paid").alias("paid")))
    per_segment = segments.join(spent, PERSON, "left").groupBy("segment").agg(
        F.count("*").alias("customers"), F.count("orders").alias("returned"), F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("new_orders"),
        F.coalesce(money_sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("new_revenue"))
    return per_segment.select("segment", "customers", "returned", percent("returned", "customers").alias("return_pct"), "new_orders", "new_revenue").orderBy("segment")
