"""Every analysis with reference SQL equals it, on the scale-0.01 folder and on the odd-row copy."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.reference import reference_sql
from shoplens.streaming import customer_last_purchase, daily_revenue, order_history, order_refresh, overdue_orders

from .compare import assert_same_rows
from .conftest import duck_views

JOBS = {name: getattr(jobs, name) for name in reference_sql() if hasattr(jobs, name)}
JOBS["streaming_daily_revenue"] = daily_revenue.streaming_daily_revenue_job
JOBS["streaming_customer_last_purchase"] = customer_last_purchase.streaming_customer_last_purchase_job
JOBS["nightly_order_refresh"] = order_refresh.nightly_order_refresh_job
JOBS["order_history"] = order_history.order_history_job
JOBS["streaming_overdue_orders"] = overdue_orders.streaming_overdue_orders_job


def _check(spark, base_dir, name):
    df = JOBS[name](spark, base_dir)
    con = duck_views(base_dir)
    ref = con.execute(reference_sql()[name])
    ref_cols = [d[0] for d in ref.description]
    assert df.columns == ref_cols, f"columns differ: {df.columns} vs {ref_cols}"
    assert_same_rows([tuple(r) for r in df.collect()], ref.fetchall(), df.columns)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
