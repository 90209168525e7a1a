"""Recency / frequency / monetary (RFM) scoring and segments, in two variants.

* Database variant (``rfm_segments``): delivered, paid orders joined to their
  accounts; recency in calendar days to the latest delivered purchase + 1 day;
  R, F, M are NTILE(4) tiles of the sorted persons.
* Analysis-script variant (``rfm_segments_master``): delivered master rows
  (payment fan-out kept); recency in whole elapsed days; R bins recency at its
  exact quartiles (ties share a bin, coinciding edges fail the job), F and M
  bin the first-ranks of frequency and monetary at the rank quartiles.

Tiles and first-ranks need the position of every person in a global order;
``bin_by_position`` finds it without funnelling all persons into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (SEGMENTS, calendar_days, elapsed_days, rfm_segment,
                                        round_half_even, round_half_up)
from shoplens.operators.ranking import bin_by_position, ntile_of_position, quantile_edges, quartile_of_rank
from shoplens.plans.common import accounts, delivered_orders, order_payment_totals, snapshot_value
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import Tables

PERSON = "customer_unique_id"
MONEY = "decimal(18,2)"


def rfm_values(t: Tables) -> DataFrame:
    """Per person of delivered, paid orders: recency (calendar days), frequency, monetary."""
    o = delivered_orders(t, "customer_id", "order_purchase_timestamp")
    paid = (o.join(accounts(t, PERSON), "customer_id")
            .join(order_payment_totals(t).select("order_id", "paid"), "order_id"))
    per_person = paid.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.round(F.sum("paid"), 2).cast(MONEY).alias("monetary"))
    snap = snapshot_value(o, "order_purchase_timestamp", plus_days=1)
    return per_person.select(PERSON, calendar_days(F.col("_last"), snap).cast("int").alias("recency"),
                             "frequency", "monetary")


def rfm_segments(t: Tables, tiles: int = 4) -> DataFrame:
    """Per person recency, frequency, monetary, NTILE scores R, F, M and the segment name."""
    ensure_checkpoint_dir(t.spark)
    scored = rfm_values(t).checkpoint(eager=True)
    falling = [F.col("recency").isNull(), -F.col("recency")]
    for name, keys in (("R", falling), ("F", [F.col("frequency")]), ("M", [F.col("monetary")])):
        scored = bin_by_position(scored, name, [*keys, F.col(PERSON)], lambda rn, n: ntile_of_position(rn, n, tiles))
    return scored.select(PERSON, "recency", "frequency", "monetary", "R", "F", "M",
                         rfm_segment().alias("segment"))


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: persons, mean recency, mean orders, mean and total revenue (rounded)."""
    return (rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(F.avg("recency"), 0).alias("avg_recency_days"),
        round_half_up(F.avg("frequency"), 1).alias("avg_orders"),
        round_half_up(F.sum("monetary").cast("decimal(24,2)") / F.count("monetary").cast("decimal(12,0)"), 0).alias("avg_revenue_brl"),
        round_half_up(F.sum("monetary"), 0).alias("total_revenue_brl"))
        .orderBy(F.desc("customers"), "segment"))


# The columns of the master table that scoring reads.
MASTER_COLUMNS = ["order_id", "order_status", PERSON, "order_purchase_timestamp", "payment_value"]


def rfm_master_values(delivered: DataFrame) -> DataFrame:
    """Per person of the delivered master rows: last purchase, frequency, monetary, recency, snapshot.

    Two-level aggregation (person x order, then person) keeps a person with very
    many orders from being one huge distinct-count group.
    """
    rows = delivered.filter(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    per_order = rows.groupBy(PERSON, "order_id").agg(
        F.max("order_purchase_timestamp").alias("_bought"), F.sum("payment_value").alias("_paid"))
    per_person = per_order.groupBy(PERSON).agg(
        F.max("_bought").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY).alias("monetary"))
    # Of the rows, not of the persons: a maximum needs neither the groups nor the joins that repeat an order.
    return (per_person.withColumn("snapshot", snapshot_value(rows, "order_purchase_timestamp", plus_days=1))
            .withColumn("recency", elapsed_days("last_purchase", "snapshot")))


def recency_edges(values: DataFrame) -> Column:
    """The five exact quartile edges of recency (scalar subquery); fails if two edges coincide."""
    edges = quantile_edges(values, "recency", alias="e")
    e = F.col("e")
    distinct = (e[0] < e[1]) & (e[1] < e[2]) & (e[2] < e[3]) & (e[3] < e[4])
    return edges.select(F.when(distinct | e.isNull(), e)
                        .otherwise(F.raise_error(F.lit("recency quartile edges must be unique")))
                        .alias("recency_edges")).scalar()


def rfm_master_scores(delivered: DataFrame) -> DataFrame:
    """rfm_master_values with R (recency quartile bins), F, M (first-rank quartiles) and segment."""
    ensure_checkpoint_dir(delivered.sparkSession)
    values = rfm_master_values(delivered).checkpoint(eager=True)
    e = F.col("recency_edges")
    r = (F.when(F.col("recency") <= e[1], 4).when(F.col("recency") <= e[2], 3)
         .when(F.col("recency") <= e[3], 2).otherwise(1)).cast("int")
    scored = values.withColumn("recency_edges", recency_edges(values)).withColumn("R", r).drop("recency_edges")
    for name, column in (("F", "frequency"), ("M", "monetary")):
        scored = bin_by_position(scored, name, [F.col(column), F.col(PERSON)], quartile_of_rank)
    return scored.withColumn("segment", rfm_segment())


def rfm_segments_master(scores: DataFrame) -> DataFrame:
    """The published columns of the scored master persons."""
    return scores.select(PERSON, "last_purchase", "frequency", "monetary", "recency", "R", "F", "M", "segment")


def rfm_segment_summary_master(rfm: DataFrame) -> DataFrame:
    """Per segment: persons and mean recency, orders, revenue (1 decimal, halves to even)."""
    return (rfm.groupBy(F.col("segment").alias("Segment")).agg(
        F.count(F.lit(1)).alias("Customers"),
        round_half_even(F.avg("recency"), 1).alias("Avg_Recency"),
        round_half_even(F.avg("frequency"), 1).alias("Avg_Orders"),
        round_half_even(F.avg(F.col("monetary").cast("double")), 1).alias("Avg_Revenue"))
        .orderBy(F.desc("Customers"), "Segment"))


def rfm_quartile_edges(values: DataFrame) -> DataFrame:
    """Quartile edges of recency and of the frequency and monetary ranks (1 + k(n-1)/4)."""
    edges = values.agg(F.percentile(F.col("recency").cast("double"), [0.0, 0.25, 0.5, 0.75, 1.0]).alias("e"),
                    F.count(F.lit(1)).alias("n"))
    rank_edge = [(1 + k * (F.col("n") - 1) / 4).cast("double") for k in range(5)]
    rec = edges.select(F.lit("recency").alias("feature"), *[F.col("e")[k].alias(f"edge_{k}") for k in range(5)])
    freq = edges.select(F.lit("frequency_rank").alias("feature"),
                        *[F.when(F.col("n") > 0, rank_edge[k]).alias(f"edge_{k}") for k in range(5)])
    mon = edges.select(F.lit("monetary_rank").alias("feature"),
                       *[F.when(F.col("n") > 0, rank_edge[k]).alias(f"edge_{k}") for k in range(5)])
    return rec.unionByName(freq).unionByName(mon)


def approx_rfm_quartile_edges(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of recency and monetary (rank error at most n / accuracy)."""
    probs = [0.25, 0.5, 0.75]
    q = values.agg(F.percentile_approx(F.col("recency").cast("double"), probs, accuracy).alias("r"),
                F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m"))
    rows = [q.select(F.lit(name).alias("feature"),
                     *[F.col(c)[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probs)])
            for name, c in (("recency", "r"), ("monetary", "m"))]
    return rows[0].unionByName(rows[1])


def outreach_list(rfm: DataFrame, min_recency: int = 60) -> DataFrame:
    """Persons whose last purchase is more than ``min_recency`` days before the snapshot."""
    return (rfm.filter(F.col("recency") > min_recency)
            .select(PERSON, "recency", "frequency", "monetary", "segment")
            .orderBy(F.desc("recency"), PERSON))


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Per RFM segment: persons and revenue, and each one's share of all persons and all revenue.

    Shows whether a small segment (Champions) carries a large part of the revenue.
    """
    agg = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                     F.sum("monetary").cast(MONEY).alias("revenue"))
    # One row per segment (seven at most): the totals' window spans a bounded frame.
    every = Window.partitionBy()
    return (agg.select("segment", "customers", "revenue",
                       round_half_up(F.col("customers") * F.lit(100).cast("decimal(3,0)")
                                     / F.sum("customers").over(every), 2).alias("pct_of_customers"),
                       round_half_up(F.col("revenue") * F.lit(100).cast("decimal(3,0)")
                                     / F.nullif(F.sum("revenue").over(every), F.lit(0)), 2).alias("pct_of_revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "segment"))


def churn_rate_by_segment(rfm: DataFrame, days: int = 90) -> DataFrame:
    """Per RFM segment: persons, persons without a purchase in the last ``days`` days, churn percent.

    rfm_segments measures recency against the latest delivered purchase plus one
    day, so a person is churned when recency - 1 exceeds ``days``: the rule of
    churn_flags applied to the same persons, without a second pass over orders.
    """
    churned = F.col("recency") - 1 > days
    agg = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churned"))
    return (agg.select("segment", "customers", "churned",
                       round_half_up(F.col("churned") * F.lit(100).cast("decimal(3,0)") / F.col("customers"), 1)
                       .alias("churn_rate_pct"))
            .orderBy(F.desc("churn_rate_pct"), "segment"))


CAMPAIGNS = {"At Risk": "win-back", "Champions": "loyalty reward"}


def winback_targets(rfm: DataFrame) -> DataFrame:
    """At Risk persons for win-back and Champions for a loyalty reward, with segment spend."""
    chosen = rfm.filter(F.col("segment").isin(*CAMPAIGNS))
    # At most two rows, one per chosen segment.
    stats = chosen.groupBy("segment").agg(
        F.avg(F.col("monetary").cast("double")).alias("segment_avg_monetary"),
        F.count(F.lit(1)).alias("segment_customers"))
    campaign = F.when(F.col("segment") == "At Risk", CAMPAIGNS["At Risk"]).otherwise(CAMPAIGNS["Champions"])
    return (chosen.join(F.broadcast(stats), "segment")
            .select(PERSON, "segment", campaign.alias("campaign"), "recency", "monetary",
                    "segment_avg_monetary", "segment_customers")
            .orderBy("segment", F.desc("monetary"), PERSON))


__all__ = ["SEGMENTS", "rfm_segments", "rfm_segment_summary", "rfm_master_scores", "rfm_segments_master",
           "rfm_segment_summary_master", "rfm_quartile_edges", "approx_rfm_quartile_edges",
           "outreach_list", "winback_targets", "segment_revenue_share", "churn_rate_by_segment"]
