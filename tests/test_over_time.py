"""Segments and churn forecasts followed through time, against reference SQL run over parts of the orders."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from shoplens.plans.forecast import churn_forecast, forecast, person_orders, standing
from shoplens.reference import reference_sql
from shoplens.sources.tables import Tables

from .compare import assert_same_rows
from .conftest import duck_views

DAYS = dt.timedelta(days=90)


@pytest.fixture(scope="module")
def segments(sf01):
    """A DuckDB connection with the segments of now (``seg``) and of 90 days before the snapshot (``old``)."""
    con, sql = duck_views(sf01), reference_sql()["rfm_segments_master"]
    con.execute(f"CREATE TABLE seg AS {sql}")
    con.execute("CREATE TABLE all_orders AS SELECT * FROM shop_orders")
    con.execute("CREATE OR REPLACE VIEW shop_orders AS SELECT * FROM all_orders WHERE order_purchase_timestamp < (SELECT max(last_purchase) - INTERVAL 89 DAY FROM seg)")
    con.execute(f"CREATE TABLE old AS {sql}")
    return con


def test_persons_at_the_cut(spark, sf01):
    out = tempfile.mkdtemp(prefix="shoplens-test-")
    found = churn_forecast(Tables(spark, sf01), out).collect()
    want = duck_views(sf01).execute("""
        WITH o AS (SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts, v
                   FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id)
                   LEFT JOIN (SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1) USING (order_id)
                   WHERE lower(order_status) = 'delivered' AND ts IS NOT NULL),
        k AS (SELECT max(ts) - INTERVAL 89 DAY AS cut FROM o)
        SELECT p, CAST(floor(epoch(any_value(cut) - max(ts) FILTER (ts < cut)) / 86400) AS INTEGER), count(*) FILTER (ts < cut),
               coalesce(sum(v) FILTER (ts < cut), 0), CAST(NOT bool_or(ts >= cut) AS INTEGER)
        FROM o, k GROUP BY 1 HAVING bool_or(ts < cut)""").fetchall()
    assert_same_rows([tuple(r)[:5] for r in found], want, ["person", "recency", "frequency", "monetary", "churned"])
    assert all(0 <= r.churn_probability <= 1 for r in found)
    auc = spark.read.parquet(f"{out}/auc").first()
    assert auc.positives + auc.negatives == len(found) and auc.auc > 0.5
    assert spark.read.parquet(f"{out}/next").count() == person_orders(Tables(spark, sf01)).select("customer_unique_id").distinct().count()


def test_later_orders_change_only_what_happened(spark, sf01):
    orders = person_orders(Tables(spark, sf01)).checkpoint()
    cut = orders.agg(F.max("bought")).first()[0] - DAYS
    now, unseen = ({r.customer_unique_id: r for r in forecast(o, cut).collect()} for o in (orders, orders.filter(F.col("bought") < F.lit(cut))))
    assert now.keys() == unseen.keys()
    assert all(r.churn_probability == unseen[p].churn_probability and r.monetary == unseen[p].monetary for p, r in now.items())
    assert all(r.churned == 1 for r in unseen.values()) and not all(r.churned == 1 for r in now.values())


def test_nobody_had_bought_before(spark):
    # Made-up orders: all within 90 days, so there is nothing to learn from.
    orders = spark.createDataFrame([("a", "2023-01-01"), ("b", "2023-02-01")], "customer_unique_id string, t string").select(
        "customer_unique_id", F.col("t").cast("timestamp_ntz").alias("bought"), F.lit(None).cast("decimal(18,2)").alias("paid"))
    found = forecast(orders, dt.datetime(2023, 1, 15)).collect()
    assert [(r.customer_unique_id, r.recency, r.churned, r.churn_probability) for r in found] == [("a", 14, 1, None)]
    assert standing(orders.filter("false"), dt.datetime(2023, 1, 15), 90).count() == 0
