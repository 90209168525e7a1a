"""Plan shape: no person-level rows funnel into one task, and no Python runs inside a query.

Each query is executed, then its final adaptive plan is walked. A shuffle into a
single partition is fine for bounded frames (one row per slice, month, segment
or partial aggregate) but not for rows that grow with the persons. The bound
below sits far under the number of persons in the scale-0.01 tables.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import rfm
from shoplens.plans.affinity import category_sets
from shoplens.plans.common import delivered_orders, payments
from shoplens.plans.master import delivered_rows, master_table
from shoplens.sources.tables import Tables

SINGLE_TASK_ROW_BOUND = 200
STAGE_WRAPPERS = ("ShuffleQueryStageExec", "BroadcastQueryStageExec", "TableCacheQueryStageExec")
PERSON_QUERIES = (
    "rfm_segments", "rfm_segment_summary", "rfm_segments_master", "churn_flags", "churn_rate",
    "customer_person_profile", "purchase_frequency", "cohort_retention", "churn_rate_history",
    "outreach_list", "winback_targets", "segment_revenue_share", "churn_rate_by_segment",
    "repeat_purchase_interval", "churn_risk_scores", "roc_points",
)


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _nodes(node):
    name = node.getClass().getSimpleName()
    yield name, node
    if name in STAGE_WRAPPERS:
        yield from _nodes(node.plan())
    elif name == "ReusedExchangeExec":
        yield from _nodes(node.child())
    for child in _children(node):
        yield from _nodes(child)


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.finalPhysicalPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan


def single_task_rows(df) -> int:
    """Largest number of rows any shuffle into a single partition wrote while ``df`` ran."""
    most = 0
    for name, node in _nodes(_final_plan(df)):
        if name == "ShuffleExchangeExec" and node.outputPartitioning().toString().startswith("SinglePartition"):
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
    return most


def python_nodes(df) -> list[str]:
    return [name for name, _ in _nodes(_final_plan(df)) if "Python" in name or "Pandas" in name]


@pytest.fixture(scope="module")
def persons(spark, sf01):
    return rfm.rfm_segments(Tables(spark, sf01)).count()


def test_a_global_window_is_caught(spark, sf01, persons):
    values = rfm.rfm_segments(Tables(spark, sf01)).select("customer_unique_id", "recency")
    naive = values.withColumn("R", F.ntile(4).over(Window.orderBy(F.desc("recency"), "customer_unique_id")))
    assert persons > 5 * SINGLE_TASK_ROW_BOUND
    assert single_task_rows(naive) >= persons


@pytest.mark.parametrize("name", PERSON_QUERIES)
def test_person_rows_never_meet_in_one_task(spark, sf01, persons, name):
    df = getattr(jobs, name)(spark, sf01)
    assert single_task_rows(df) <= SINGLE_TASK_ROW_BOUND
    assert python_nodes(df) == []


def test_removing_repeats_and_joining_take_one_shuffle_per_table(spark, sf01):
    t = Tables(spark, sf01)
    joined = delivered_orders(t, "order_purchase_timestamp").join(payments(t, "payment_value").hint("merge"), "order_id")
    assert [name for name, _ in _nodes(_final_plan(joined))].count("ShuffleExchangeExec") == 2


# Columns none of these queries reads: the scans must not read them either.
UNREAD = {"order_approved_at", "order_delivered_carrier_date", "customer_city", "customer_zip_code_prefix",
          "payment_type", "payment_installments", "price", "freight_value", "shipping_limit_date"}


def scan_columns(df) -> list[set[str]]:
    return [set(node.requiredSchema().fieldNames())
            for name, node in _nodes(_final_plan(df)) if name == "FileSourceScanExec"]


@pytest.mark.parametrize("name", ["monthly_revenue_master", "master_row_counts"])
def test_totals_of_master_rows_are_found_per_order(spark, sf01, name):
    made = 0
    for node, plan in _nodes(_final_plan(getattr(jobs, name)(spark, sf01))):
        if node.endswith("JoinExec"):
            made = max(made, plan.metrics().apply("numOutputRows").value())
    assert 0 < made <= Tables(spark, sf01).orders.select("order_id").distinct().count()


@pytest.mark.parametrize("name", ["order_status_share", "order_status_counts", "order_null_audit"])
def test_order_audits_remove_repeats_by_hashing(spark, sf01, name):
    assert "SortAggregateExec" not in {node for node, _ in _nodes(_final_plan(getattr(jobs, name)(spark, sf01)))}


@pytest.mark.parametrize("name", ["monthly_revenue_master", "review_score_distribution", "churn_flags",
                                  "delivery_by_state", "referential_integrity_audit", "order_null_audit",
                                  "seller_delivery_performance", "late_delivery_by_state"])
def test_scans_read_only_the_columns_used(spark, sf01, name):
    scans = scan_columns(getattr(jobs, name)(spark, sf01))
    assert scans
    for cols in scans:
        assert not cols & UNREAD, f"{name} reads {sorted(cols & UNREAD)}"


def test_summary_reads_accounts_and_products_only_where_they_count(spark, sf01):
    read = set().union(*scan_columns(jobs.business_summary(spark, sf01)))
    assert {"payment_value", "review_score"} <= read
    assert not read & {"product_id", "customer_id", "customer_unique_id"}


def test_the_latest_purchase_is_found_without_grouping_persons_again(spark, sf01):
    t = Tables(spark, sf01)
    values = rfm.rfm_master_values(delivered_rows(master_table(t, rfm.MASTER_COLUMNS)))
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan
    # By person and order, and by person.
    assert plan.count("Aggregate [customer_unique_id") == 2


def test_category_sets_take_one_shuffle_by_person(spark, sf01):
    shuffles = [node.outputPartitioning().toString() for name, node in _nodes(_final_plan(category_sets(Tables(spark, sf01)))) if name == "ShuffleExchangeExec"]
    assert sum("customer_unique_id" in dealt for dealt in shuffles) == 1
