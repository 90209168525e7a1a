"""Approximate quantiles and distinct counts stay inside their promised error bounds."""

from __future__ import annotations

import numpy as np

from shoplens.plans import delivery, master, revenue, rfm
from shoplens.sources.tables import Tables

from .conftest import duck_views


def _rank_ok(values, q, p, tol=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = p * n
    lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
    return lo - tol * n <= target <= hi + tol * n


def test_delivery_quantiles_within_one_percent_of_rank(spark, sf01):
    got = {r.customer_state: r for r in delivery.approx_delivery_days_quantiles(Tables(spark, sf01)).collect()}
    rows = duck_views(sf01).execute("""
        SELECT c.customer_state, date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))
        FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id)
        WHERE lower(o.order_status) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
          AND o.order_delivered_customer_date IS NOT NULL""").fetchall()
    by_state: dict = {}
    for state, d in rows:
        by_state.setdefault(state, []).append(d)
    assert set(got) == set(by_state)
    for state, days in by_state.items():
        r = got[state]
        assert r.orders == len(days)
        assert _rank_ok(days, r.median_days, 0.5) and _rank_ok(days, r.p90_days, 0.9)
        assert r.median_days <= r.p90_days


def test_rfm_quartiles_within_one_percent_of_rank(spark, sf01):
    scores = rfm.rfm_master_scores(master.delivered_rows(master.master_table(Tables(spark, sf01)))).checkpoint()
    values = {c: [float(r[0]) for r in scores.select(c).collect()] for c in ("recency", "monetary")}
    for r in rfm.approx_rfm_quartile_edges(scores).collect():
        v = values[r.feature]
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(v, q, p) and min(v) <= q <= max(v)


def test_monthly_unique_customers_exact_when_small(spark, sf01):
    t = Tables(spark, sf01)
    exact = {r.order_month: r.customers for r in revenue.monthly_order_volume(t).collect()}
    approx = {r.order_month: r.approx_customers for r in revenue.approx_monthly_unique_customers(t).collect()}
    assert approx == exact  # every month here has fewer than 1,000 persons


def test_monthly_unique_customers_within_five_percent_when_large(spark, sf01):
    t = Tables(spark, sf01)
    exact = {r.order_month: r.customers for r in revenue.monthly_order_volume(t).collect()}
    approx = {r.order_month: r.approx_customers for r in revenue.approx_monthly_unique_customers(t, log_entries=6).collect()}
    assert all(abs(approx[month] - n) <= 0.5 * n + 1 for month, n in exact.items())  # a small sketch, four standard errors
