"""RFM tiles: exact tile sizes, order laws, values equal to reference SQL, summary agreement."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import rfm_segment
from shoplens.plans import churn, rfm
from shoplens.sources.tables import SCHEMAS, Tables

from .compare import assert_same_rows
from .conftest import duck_views

VALUES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(order_status) = 'delivered'),
snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS s FROM o)
SELECT c.customer_unique_id,
       CAST(date_diff('day', CAST(max(o.order_purchase_timestamp) AS DATE), CAST(max(snap.s) AS DATE)) AS INTEGER) AS recency,
       count(DISTINCT o.order_id) AS frequency, CAST(round(sum(p.payment_value), 2) AS DECIMAL(18,2)) AS monetary
FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id, snap
GROUP BY 1
"""


def _tile_sizes(n, k=4):
    q, m = divmod(n, k)
    return [q + 1 if i < m else q for i in range(k)]


@pytest.fixture(scope="module")
def segments(spark, sf01):
    return [r.asDict() for r in rfm.rfm_segments(Tables(spark, sf01)).collect()]


def test_values_match_reference(spark, sf01, segments):
    ref = duck_views(sf01).execute(VALUES_SQL).fetchall()
    got = [(r["customer_unique_id"], r["recency"], r["frequency"], r["monetary"]) for r in segments]
    assert_same_rows(got, ref, ["customer_unique_id", "recency", "frequency", "monetary"])


@pytest.mark.parametrize("score", ["R", "F", "M"])
def test_tiles_have_ntile_sizes(segments, score):
    sizes = Counter(r[score] for r in segments)
    assert [sizes[t] for t in (1, 2, 3, 4)] == _tile_sizes(len(segments))


@pytest.mark.parametrize("value,score,sign", [("recency", "R", -1), ("frequency", "F", 1), ("monetary", "M", 1)])
def test_tiles_follow_the_value_order(segments, value, score, sign):
    rows = [r for r in segments if r[value] is not None]
    ordered = sorted(rows, key=lambda r: sign * float(r[value]))
    for a, b in zip(ordered, ordered[1:]):
        if sign * float(a[value]) < sign * float(b[value]):
            assert a[score] <= b[score]


def test_summary_agrees_with_segments(spark, sf01):
    seg = rfm.rfm_segments(Tables(spark, sf01)).checkpoint()
    counts = Counter(r.segment for r in seg.collect())
    summary = {r.segment: r for r in rfm.rfm_segment_summary(seg).collect()}
    assert {k: v.customers for k, v in summary.items()} == dict(counts)
    assert len(summary) <= 7
    checked = seg.select(rfm_segment().alias("s"), "segment").filter(F.col("s") != F.col("segment")).count()
    assert checked == 0


def test_coinciding_recency_edges_fail_the_job(spark):
    # Made-up master rows: four of five persons bought at the same moment.
    ts = "2023-01-01 10:00:00"
    rows = [(f"p{i}", f"o{i}", ts if i < 4 else "2022-01-01 10:00:00", 10.0) for i in range(5)]
    df = (spark.createDataFrame(rows, "customer_unique_id string, order_id string, t string, payment_value double")
          .select("customer_unique_id", "order_id", F.to_timestamp_ntz("t").alias("order_purchase_timestamp"),
                  F.col("payment_value").cast("decimal(12,2)").alias("payment_value")))
    with pytest.raises(Exception, match="unique"):
        rfm.rfm_master_scores(df).collect()


def test_empty_tables_give_empty_segments(spark):
    empty = Tables.from_frames(spark, {})
    assert rfm.rfm_segments(empty).count() == 0
    assert SCHEMAS["shop_orders"].fieldNames()[0] == "order_id"


def test_churn_by_segment_agrees_with_churn_flags(spark, sf01):
    t = Tables(spark, sf01)
    seg = rfm.rfm_segments(t).checkpoint()
    by_segment = rfm.churn_rate_by_segment(seg).collect()
    flags = churn.churn_flags(t)
    flag_rows = flags.count()
    flag_churned = flags.filter(F.col("churn_status") == "Churned").count()
    assert sum(r.customers for r in by_segment) == flag_rows
    assert sum(r.churned for r in by_segment) == flag_churned
    for r in by_segment:
        assert 0 <= r.churned <= r.customers


def test_segment_shares_add_up(spark, sf01):
    seg = rfm.rfm_segments(Tables(spark, sf01)).checkpoint()
    shares = rfm.segment_revenue_share(seg).collect()
    total = seg.agg(F.sum("monetary")).first()[0]
    assert sum(r.revenue for r in shares) == total
    assert abs(sum(r.pct_of_customers for r in shares) - 100) < 0.05
    assert abs(sum(r.pct_of_revenue for r in shares) - 100) < 0.05
