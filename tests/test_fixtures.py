"""Small hand-built tables for the traps: fan-out, case, midnight, day-90 boundary, lateness, histogram edges."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import affinity, churn, delivery, master, quality, revenue, rfm
from shoplens.sources.tables import SCHEMAS, Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def order(oid, cust, status="delivered", bought="2023-01-10 12:00:00", delivered=None, promised=None, approved=None):
    return {"order_id": oid, "customer_id": cust, "order_status": status,
            "order_purchase_timestamp": ts(bought) if bought else None,
            "order_approved_at": ts(approved) if approved else None,
            "order_delivered_customer_date": ts(delivered) if delivered else None,
            "order_estimated_delivery_date": ts(promised) if promised else None}


def account(cid, person, state="SP"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": 1000,
            "customer_city": "town", "customer_state": state}


def pay(oid, seq, value, kind="credit_card"):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind, "payment_installments": 1,
            "payment_value": value and Decimal(value)}


def item(oid, n, product="pr1"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": "s1",
            "shipping_limit_date": ts("2023-01-11 00:00:00"), "price": Decimal("10.00"), "freight_value": Decimal("1.00")}


def review(oid, rid, score):
    return {"review_id": rid, "order_id": oid, "review_score": score, "review_creation_date": ts("2023-02-01 00:00:00")}


def bundle(spark, orders=(), accounts=(), items=(), payments=(), reviews=(), products=None):
    products = products if products is not None else [{"product_id": "pr1", "product_category_name": "casa"}]
    return Tables.from_frames(spark, {
        "shop_orders": frame(spark, "shop_orders", orders), "shop_customers": frame(spark, "shop_customers", accounts),
        "shop_order_items": frame(spark, "shop_order_items", items), "shop_payments": frame(spark, "shop_payments", payments),
        "shop_reviews": frame(spark, "shop_reviews", reviews), "shop_products": frame(spark, "shop_products", products)})


def test_fanout_is_kept_in_master_sums_and_not_in_database_sums(spark):
    t = bundle(spark, [order("o1", "c1")], [account("c1", "p1")], [item("o1", 1), item("o1", 2)],
               [pay("o1", 1, "30.00"), pay("o1", 2, "10.00")], [review("o1", "r1", 5), review("o1", "r2", 3)])
    m = master.master_table(t)
    assert m.count() == 8
    monthly = master.monthly_revenue_master(master.delivered_rows(m)).first()
    assert monthly.payment_value == Decimal("160.00")
    growth = revenue.monthly_revenue_growth(t).first()
    assert growth.revenue == Decimal("40.00")
    top = revenue.top_categories(t).first()
    assert (top.total_orders, top.total_revenue, top.avg_order_value) == (1, Decimal("80.00"), 20.0)
    assert master.review_score_distribution(master.delivered_rows(m)).collect()[0].n == 4


def test_master_rows_are_the_same_with_fewer_columns(spark):
    # Made up: repeated rows, no account, no such product, no lines, null status, time and value.
    orders = [order("o1", "c1"), order("o1", "c1"), order("o2", "gone", delivered="2023-01-12 00:00:00"), order("o3", "c1", None, None)]
    odd = bundle(spark, orders, [account("c1", "p1"), account("c1", "p1")], [item("o1", 1), item("o1", 1), item("o1", 2, "gone"), item("o2", 1)],
                 [pay("o1", 1, "30.00"), pay("o1", 2, "10.00"), pay("o1", 2, "10.00"), pay("o3", 1, None)], [review("o1", "r1", 5), review("o1", "r2", None)])
    for t, rows in ((odd, 10), (bundle(spark, products=[]), 0)):
        whole = master.master_table(t)
        for columns in (["order_id", "order_status", "payment_value", "delivery_days", "review_score"], ["customer_id", "product_id"],
                        ["customer_unique_id", "payment_value"], ["order_id", "product_category_name"]):
            found = master.master_table(t, columns)
            assert found.columns == columns and found.count() == rows
            assert Counter(found.collect()) == Counter(whole.select(*columns).collect())


def test_status_case_counts_for_database_variants_only(spark):
    t = bundle(spark, [order("o1", "c1", "DELIVERED"), order("o2", "c2", "delivered", "2023-02-10 12:00:00")],
               [account("c1", "p1"), account("c2", "p2")], payments=[pay("o1", 1, "5.00"), pay("o2", 1, "7.00")])
    assert revenue.monthly_revenue_growth(t).count() == 2
    assert master.monthly_revenue_master(master.delivered_rows(master.master_table(t))).count() == 1
    share = {r.order_status: r.order_count for r in quality.order_status_share(t).collect()}
    assert share == {"delivered": 2}
    exact = {r.order_status: r.order_count for r in quality.order_status_counts(t).collect()}
    assert exact == {"DELIVERED": 1, "delivered": 1}


def test_zero_revenue_month_gives_null_growth(spark):
    t = bundle(spark, [order("o1", "c1", bought="2023-01-05 10:00:00"), order("o2", "c1", bought="2023-02-05 10:00:00"),
                       order("o3", "c1", bought="2023-03-05 10:00:00")], [account("c1", "p1")],
               payments=[pay("o1", 1, "10.00"), pay("o2", 1, "0.00"), pay("o3", 1, "5.00")])
    rows = revenue.monthly_revenue_growth(t).collect()
    assert [r.mom_growth_pct for r in rows] == [None, -100.0, None]
    assert rows[-1].cumulative_revenue == Decimal("15.00")


@pytest.mark.parametrize("last,churned_sql", [("2023-01-02 23:59:59", True), ("2023-01-03 00:00:01", False)])
def test_calendar_day_boundary_of_90_days(spark, last, churned_sql):
    # The snapshot order is bought on 2023-04-03; 2023-01-02 is 91 calendar days earlier.
    t = bundle(spark, [order("o1", "c1", bought=last), order("o2", "c2", bought="2023-04-03 00:00:05")],
               [account("c1", "p1"), account("c2", "p2")], payments=[pay("o1", 1, "1.00"), pay("o2", 1, "1.00")])
    flags = {r.customer_unique_id: r.churn_status for r in churn.churn_flags(t).collect()}
    assert (flags["p1"] == "Churned") == churned_sql
    assert flags["p2"] == "Active"


@pytest.mark.parametrize("last,churned", [("2023-01-03 10:00:00", 1), ("2023-01-03 10:00:02", 0)])
def test_timestamp_boundary_of_master_churn_label(spark, last, churned):
    # Snapshot = 2023-04-02 10:00:01 + 1 day; cut-off = snapshot - 90 days = 2023-01-03 10:00:01.
    t = bundle(spark, [order("o1", "c1", bought=last), order("o2", "c2", bought="2023-04-02 10:00:01")],
               [account("c1", "p1"), account("c2", "p2")])
    scores = rfm.rfm_master_values(master.delivered_rows(master.master_table(t))).withColumn("segment", F.lit("x"))
    labels = {r.customer_unique_id: r.churned for r in churn.churn_labels_master(scores).collect()}
    assert labels["p1"] == churned and labels["p2"] == 0


def test_recency_is_calendar_or_elapsed_by_variant(spark):
    # Latest purchase 2023-03-01 00:00:01; the other person bought the day before at 23:59:59.
    t = bundle(spark, [order("o1", "c1", bought="2023-02-28 23:59:59"), order("o2", "c2", bought="2023-03-01 00:00:01")],
               [account("c1", "p1"), account("c2", "p2")], payments=[pay("o1", 1, "1.00"), pay("o2", 1, "1.00")])
    sql = {r.customer_unique_id: r.recency for r in rfm.rfm_values(t).collect()}
    py = {r.customer_unique_id: r.recency for r in rfm.rfm_master_values(master.delivered_rows(master.master_table(t))).collect()}
    assert sql == {"p1": 2, "p2": 1}
    assert py == {"p1": 1, "p2": 1}


def test_lateness_bucket_edges(spark):
    lates = [-1, 0, 1, 7, 8, 14, 15]
    orders, reviews = [], []
    for i, late in enumerate(lates):
        promised = dt.datetime(2023, 2, 1)
        delivered_at = promised + dt.timedelta(days=late, hours=5)
        orders.append(order(f"o{i}", "c1", delivered=delivered_at.isoformat(sep=" "), promised=promised.isoformat(sep=" ")))
        reviews.append(review(f"o{i}", f"r{i}", 1 + i % 5))
    t = bundle(spark, orders, [account("c1", "p1")], reviews=reviews)
    got = {r.delivery_bucket: r.orders for r in delivery.late_delivery_buckets(t).collect()}
    assert got == {"On Time / Early": 2, "1–7 Days Late": 2, "8–14 Days Late": 2, "15+ Days Late": 1}


def test_histogram_of_a_single_value_and_of_range_edges(spark):
    rows = [(5, 10), (5, 10), (4, 0), (4, 60), (4, 30)]
    df = spark.createDataFrame(rows, "review_score int, delivery_days int")
    hist = {(r.review_score, r.bin): r for r in delivery.delivery_days_histogram(df).collect()}
    assert len(hist) == 40
    assert hist[(5, 10)].n == 2 and hist[(5, 10)].left == 9.5 + 10 * 0.05
    assert hist[(4, 0)].n == 1 and hist[(4, 19)].n == 1 and hist[(4, 10)].n == 1
    for score in (4, 5):
        total = sum(r.density * (r.right - r.left) for (s, _), r in hist.items() if s == score)
        assert abs(total - 1.0) < 1e-9


def test_empty_tables(spark):
    t = bundle(spark)
    assert quality.order_null_audit(t).first().total_orders == 0
    assert quality.order_null_audit(t).first().pct_missing_delivery is None
    assert revenue.monthly_revenue_growth(t).count() == 0
    assert churn.churn_rate(t).first().churn_rate_pct is None
    assert master.master_row_counts(master.master_table(t)).first().master_rows == 0
    assert delivery.late_review_slope(t).first().n_rows == 0


def test_repeat_purchase_gaps_equal_a_brute_force_count(spark):
    # Made-up orders: one heavy buyer on two accounts (two orders at the same moment),
    # a one-time buyer, a canceled order and an order without a purchase time.
    heavy = [f"2023-01-{d:02d} 09:00:00" for d in (1, 1, 2, 9, 20)] + ["2023-04-01 10:00:00", "2024-05-01 10:00:00"]
    orders = [order(f"h{i}", "c1" if i % 2 else "c2", bought=b) for i, b in enumerate(heavy)]
    orders += [order("h0", "c2", bought=heavy[0]),  # an exact repeat of a row
               order("x1", "c1", status="canceled", bought="2023-01-05 09:00:00"),
               order("x2", "c1", bought=None),
               order("s1", "c3", bought="2023-03-03 08:00:00"),
               order("g1", "c4", bought="2023-01-31 23:59:59"), order("g2", "c4", bought="2023-05-11 00:00:01")]
    accounts = [account("c1", "p1"), account("c2", "p1"), account("c3", "p2"), account("c4", "p3")]
    t = bundle(spark, orders, accounts)
    got = {r.gap_bucket: r.intervals for r in churn.repeat_purchase_interval(t).collect()}

    expected = {label: 0 for label, _, _ in churn.GAP_BUCKETS}
    by_person = {"p1": sorted(ts(b).date() for b in heavy),
                 "p3": [dt.date(2023, 1, 31), dt.date(2023, 5, 11)]}
    for dates in by_person.values():
        for a, b in zip(dates, dates[1:]):
            gap = (b - a).days
            label = next(lbl for lbl, lo, hi in churn.GAP_BUCKETS if gap >= lo and (hi is None or gap <= hi))
            expected[label] += 1
    assert got == expected
    assert sum(got.values()) == 7


def test_means_are_rounded_once(spark):
    """4.49499975 is 4.49, not 4.495 and then 4.5."""
    df = spark.createDataFrame([(90345, 20099)], "total long, n long")
    assert df.select(delivery._exact_mean(F.col("total"), F.col("n"), 2)).first()[0] == 4.49


def test_churn_history_with_a_short_window(spark, sf01):
    assert churn.churn_rate_history(Tables(spark, sf01), days=20).filter("churned > customers").count() == 0


def test_snapshot_follows_the_last_purchase_of_a_known_person(spark):
    # Made up: the later orders have no account, no time or another status.
    orders = [order("o1", "c1"), order("o1", "c1"), order("o2", "c2", bought="2023-01-05 12:00:00"), order("o3", "gone", bought="2023-03-01 00:00:00"),
              order("o4", "c1", bought=None), order("o5", "c1", "canceled", "2023-04-01 00:00:00")]
    t = bundle(spark, orders, [account("c1", "p1"), account("c2", "p2")], [item("o1", 1), item("o1", 2)], [pay("o1", 1, "30.00")])
    values = rfm.rfm_master_values(master.delivered_rows(master.master_table(t, rfm.MASTER_COLUMNS))).collect()
    assert {(r.customer_unique_id, r.snapshot, r.recency, r.frequency, r.monetary) for r in values} == {
        ("p1", ts("2023-01-11 12:00:00"), 1, 1, Decimal("60.00")), ("p2", ts("2023-01-11 12:00:00"), 6, 1, Decimal("0.00"))}
    assert rfm.rfm_master_values(master.delivered_rows(master.master_table(bundle(spark), rfm.MASTER_COLUMNS))).isEmpty()


def test_category_sets_hold_each_category_once(spark):
    # Made up: repeated rows, a category bought twice, none, and an empty name.
    products = [{"product_id": p, "product_category_name": c} for p, c in (("pr1", "casa"), ("pr2", "casa"), ("pr3", None), ("pr4", ""), ("pr5", "arte"))]
    lines = [item("o1", 1), item("o1", 1), item("o1", 2, "pr2"), item("o2", 1, "pr5"), item("o2", 2, "pr3"), item("o2", 3, "pr4"), item("o3", 1, "pr3")]
    t = bundle(spark, [order("o1", "c1"), order("o2", "c1"), order("o3", "c2")], [account("c1", "p1"), account("c2", "p2")], lines, products=products)
    assert [tuple(r) for r in affinity.category_sets(t).collect()] == [("p1", ["", "arte", "casa"])]
    assert affinity.category_sets(bundle(spark)).isEmpty()
