"""Comment words, score drivers, the history of orders and the lateness forecast, on made-up rows and against plain computations."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shoplens.plans import models
from shoplens.plans.late_forecast import late_delivery_forecast
from shoplens.plans.review_insight import review_complaint_words, review_score_drivers, words_of
from shoplens.sources.refresh import with_updates
from shoplens.sources.tables import SCHEMAS, Tables, table_path
from shoplens.streaming.order_history import as_of, order_history

from .compare import assert_same_rows
from .conftest import data_root, duck_views


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")


def test_words_ignore_case_and_accents():
    assert words_of("Não NAO nao, ótimo!Ótimo 2x") == {"nao", "otimo", "x"}
    assert words_of("½ ① 12 ́") == set()
    assert words_of("áb") == {"ab"}  # the accent is a character of its own


def test_words_of_titles_and_messages(spark):
    # Made-up reviews: repeated, without a score, without words.
    rows = [("r1", "o1", 1, "Ruim", "atraso, ATRASO"), ("r1", "o1", 1, "Ruim", "atraso, ATRASO"), ("r2", "o2", 5, None, "bom"),
            ("r3", "o3", None, "ruim", None), ("r4", "o4", 2, None, None), ("r5", "o5", 4, "rui", "m")]
    frame = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["shop_reviews"] if f.name not in frame.columns}
    t = Tables.from_frames(spark, {"shop_reviews": frame.withColumns(missing)})
    mean = 10 / 3
    assert_same_rows([tuple(r) for r in review_complaint_words(t).collect()],
                     [("ruim", 1, 1.0, 1 - mean), ("atraso", 1, 1.0, 1 - mean), ("bom", 1, 5.0, 5 - mean), ("rui", 1, 4.0, 4 - mean), ("m", 1, 4.0, 4 - mean)],
                     ["word", "reviews", "avg_review_score", "score_gap"])


def test_all_drivers_without_orders(spark):
    found = review_score_drivers(Tables.from_frames(spark, {})).collect()
    assert len(found) == 7 and all(r.orders == 0 and r.rank_correlation is None for r in found)


def test_history_takes_late_rows_in_later_runs(spark, sf01):
    source, state, t = _scratch(), _scratch(), Tables(spark, sf01)
    updates = spark.read.parquet(table_path(sf01, "shop_order_updates"))
    whole = order_history(t, table_path(sf01, "shop_order_updates"), _scratch())
    for name, part in {"a": "exported_at >= '2024-01-25'", "b": "exported_at < '2024-02-05'"}.items():  # overlapping, the older ones last
        updates.filter(part).coalesce(1).write.parquet(f"{source}/{name}")
        found = order_history(t, f"{source}/*", state)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    # The latest states are the current orders, and earlier times give what was known then.
    for moment in (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 20, 12), dt.datetime(2030, 1, 1)):
        want = with_updates(t.orders, updates.filter(F.col("exported_at") <= F.lit(moment).cast("timestamp_ntz")), "shop_orders").drop("exported_at")
        assert sorted(map(str, as_of(found, moment).collect())) == sorted(map(str, want.collect()))


def test_lateness_forecast(spark):
    base, out = str(data_root() / "sf0.1"), _scratch()
    t, updates = Tables(spark, base), spark.read.parquet(table_path(base, "shop_order_updates"))
    found = late_delivery_forecast(t, updates, out).collect()
    want = duck_views(base).execute("""
        WITH o AS (SELECT DISTINCT order_id, order_status AS s, CAST(order_estimated_delivery_date AS DATE) AS d FROM shop_orders),
        u AS (SELECT order_id, arg_max(coalesce(lower(order_status), ''), exported_at) AS s, max_by(struct_pack(t := order_delivered_customer_date), exported_at).t AS t
              FROM shop_order_updates GROUP BY 1)
        SELECT order_id, d, CASE WHEN u.s = 'delivered' THEN CAST(CAST(u.t AS DATE) > d AS INTEGER) WHEN u.s IN ('canceled', 'unavailable') THEN NULL
                                 WHEN d < (SELECT CAST(max(exported_at) AS DATE) FROM shop_order_updates) THEN 1 END
        FROM o LEFT JOIN u USING (order_id)
        WHERE coalesce(lower(o.s), '') NOT IN ('delivered', 'canceled', 'unavailable')
          AND d >= (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM shop_orders)""").fetchall()
    assert_same_rows([(r.order_id, r.promised_date, r.late) for r in found], want, ["order_id", "promised_date", "late"])
    auc = spark.read.parquet(f"{out}/auc").first()
    assert auc.positives + auc.negatives >= 400 and auc.auc >= 0.75
    # Updates change only what happened.
    unseen = {r.order_id: r for r in late_delivery_forecast(t, updates.filter("false"), _scratch()).collect()}
    assert all(unseen[r.order_id].late_probability == r.late_probability and unseen[r.order_id].late is None for r in found)


def test_lateness_without_delivered_orders(spark):
    # Made-up orders: the only one waits, and nothing can be learnt.
    row = {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": "2023-05-01", "order_estimated_delivery_date": "2023-05-09"}
    orders = spark.range(1).select(*[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS["shop_orders"]])
    updates = orders.withColumn("exported_at", F.lit("2023-05-10 03:00:00").cast("timestamp_ntz"))
    found = late_delivery_forecast(Tables.from_frames(spark, {"shop_orders": orders}), updates, _scratch()).collect()
    assert [(r.order_id, r.late_probability, r.late) for r in found] == [("o1", None, 1)]


def test_forest_gets_like_rows_together_and_sorted_once(spark, monkeypatch):
    given = []
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: given.append(rows))
    rows = spark.range(200).selectExpr("id", "double(id % 5) AS x", "int(id % 2) AS late", "false AS is_test")
    models.fit_forest(rows, ("x",), partitions=3, key="id", label="late", near=("x",))
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    found = [tuple(r) for r in given[0].select(F.spark_partition_id(), "x").collect()]
    assert len(found) == 200 and found == sorted(found)
