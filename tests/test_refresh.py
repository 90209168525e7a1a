"""Nightly updates: the latest export wins whatever arrives last, later runs go on, and a stop loses nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.reference import reference_sql
from shoplens.sources import refresh
from shoplens.sources.tables import Tables, read_table, table_path
from shoplens.streaming.common import update_stream
from shoplens.streaming.order_refresh import nightly_order_refresh
from shoplens.streaming.overdue_orders import overdue_orders, run_overdue_orders

from .compare import assert_same_rows
from .conftest import duck_views


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")


def _deal(spark, base_dir: str, table: str, target: str, parts: dict[str, str]) -> None:
    """Write the updates that meet each condition as a file of their own."""
    updates = spark.read.parquet(table_path(base_dir, table))
    for name, condition in parts.items():
        updates.filter(condition).coalesce(1).write.mode("append").parquet(f"{target}/{name}")


def _reference(base_dir: str, name: str) -> list[tuple]:
    return duck_views(base_dir).execute(reference_sql()[name]).fetchall()


NEWEST_FIRST = {"a": "exported_at >= '2024-02-10'", "b": "exported_at >= '2024-01-20' AND exported_at < '2024-02-10'"}
OLDEST_LAST = {"c": "exported_at < '2024-01-20'", "d": "exported_at >= '2024-02-10'"}  # the last one again


def test_late_and_repeated_updates_in_later_runs(spark, sf01):
    orders, payments, state, t = _scratch(), _scratch(), _scratch(), Tables(spark, sf01)
    for parts in (NEWEST_FIRST, OLDEST_LAST):
        _deal(spark, sf01, "shop_order_updates", orders, parts)
        _deal(spark, sf01, "shop_payment_updates", payments, parts)
        found = nightly_order_refresh(t, f"{orders}/*", f"{payments}/*", state)
    want = _reference(sf01, "nightly_order_refresh")
    assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)
    # The written tables: one row per key, and the payments of new orders among them.
    current = spark.read.parquet(refresh.last_version(spark, f"{state}/shop_orders"))
    updates = spark.read.parquet(table_path(sf01, "shop_order_updates"))
    assert current.count() == current.select("order_id").distinct().count() == read_table(spark, sf01, "shop_orders").select("order_id").union(updates.select("order_id")).distinct().count()
    paid = spark.read.parquet(refresh.last_version(spark, f"{state}/shop_payments"))
    assert spark.read.parquet(table_path(sf01, "shop_payment_updates")).join(paid, ["order_id", "payment_sequential"], "left_anti").count() == 0
    # Without new files nothing is read or written again.
    version = refresh.last_version(spark, f"{state}/shop_orders")
    assert sorted(nightly_order_refresh(t, f"{orders}/*", f"{payments}/*", state).collect()) == sorted(found.collect())
    assert refresh.last_version(spark, f"{state}/shop_orders") == version


def test_stop_within_a_batch_is_made_good(spark, sf01, monkeypatch):
    source, state, t = _scratch(), _scratch(), Tables(spark, sf01)
    _deal(spark, sf01, "shop_order_updates", source, NEWEST_FIRST | OLDEST_LAST)
    whole, calls = refresh.with_updates, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return whole(*args)

    monkeypatch.setattr(refresh, "with_updates", stops_once)
    with pytest.raises(Exception, match="stopped"):
        run_overdue_orders(t, f"{source}/*", state, max_files_per_trigger=1)
    found = run_overdue_orders(t, f"{source}/*", state, max_files_per_trigger=1)
    assert len(calls) == 5  # four files, one of them twice
    assert_same_rows([tuple(r) for r in found.collect()], _reference(sf01, "streaming_overdue_orders"), found.columns)


def test_orders_come_on_and_off_the_list(spark):
    # Made-up orders: "slow" becomes overdue without an update of its own, "late" is delivered by a row that arrives early.
    columns = "order_id string, customer_id string, order_status string, order_estimated_delivery_date string, exported_at string"
    rows = spark.createDataFrame([("slow", "c1", "shipped", "2024-01-10", None), ("late", "c2", None, "2024-01-02", None)], columns)

    def as_orders(df):
        times = {c: F.col(c).cast("timestamp_ntz") for c in ("order_estimated_delivery_date", "exported_at")}
        empty = {c: F.lit(None).cast("timestamp_ntz") for c in refresh.SCHEMAS["shop_orders"].names if c not in df.columns}
        return df.withColumns(times | empty).select(*refresh.SCHEMAS["shop_orders"].names, "exported_at")

    def listed(*updates):
        new = as_orders(spark.createDataFrame(list(updates), columns))
        return [(r.order_id, r.days_overdue) for r in overdue_orders(refresh.with_updates(as_orders(rows), new, "shop_orders")).orderBy("order_id").collect()]

    other = ("new", "c3", "created", None, "2024-01-05 02:00:00")
    assert listed(other) == [("late", 3)]
    assert listed(other, ("x", "c4", "Delivered", "2023-12-01", "2024-01-12 02:00:00")) == [("late", 10), ("slow", 2)]
    assert listed(("late", "c2", "DELIVERED", "2024-01-02", "2024-01-11 02:00:00"), ("late", "c2", "shipped", "2024-01-02", "2024-01-05 02:00:00")) == [("slow", 1)]


def test_without_updates_the_export_stays(spark, sf01):
    stream = update_stream(spark, _scratch(), "shop_orders")
    current = refresh.refresh_table(read_table(spark, sf01, "shop_orders"), stream, "shop_orders", _scratch())
    assert sorted(current.drop("exported_at").collect()) == sorted(read_table(spark, sf01, "shop_orders").distinct().collect())
    assert overdue_orders(current).count() == 0
