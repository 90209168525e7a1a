"""Streams, ingestion and keyed upsert: restart without loss or double counting, replay changes nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import reports
from shoplens.reference import reference_sql
from shoplens.sources.ingest import ingest_raw_exports
from shoplens.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table
from shoplens.sources.upsert import upsert_batches
from shoplens.streaming.customer_last_purchase import run_last_purchase
from shoplens.streaming.daily_revenue import run_daily_revenue

from .compare import assert_same_rows
from .conftest import duck_views


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")


def _write_order_files(spark, base_dir: str, target: str, pieces: list[str]) -> None:
    orders = read_table(spark, base_dir, "shop_orders")
    for i, cond in enumerate(pieces):
        orders.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{target}/part{i}")


YEARS = ["year(order_purchase_timestamp) = 2021 AND crc32(order_id) % 3 > 0", "year(order_purchase_timestamp) = 2022",
         "year(order_purchase_timestamp) >= 2023 OR order_purchase_timestamp IS NULL",
         # Late rows: all of 2021 after everything else, a third of the orders for the first time.
         "year(order_purchase_timestamp) = 2021"]


@pytest.mark.parametrize("job,name", [(run_daily_revenue, "streaming_daily_revenue"),
                                      (run_last_purchase, "streaming_customer_last_purchase")])
def test_stream_restarts_without_loss_or_double_count(spark, sf01, job, name):
    src, out = _scratch(), _scratch()
    t = Tables(spark, sf01)
    _write_order_files(spark, sf01, f"{src}/a", YEARS[:2])
    first = job(spark, f"{src}/a/*", t, out, max_files_per_trigger=1)
    assert first.count() > 0
    # The stream restarts from its checkpoint and sees the rest, late rows included.
    _write_order_files(spark, sf01, f"{src}/b", YEARS[2:])
    final = job(spark, f"{src}/*/*", t, out, max_files_per_trigger=1)
    ref = duck_views(sf01).execute(reference_sql()[name])
    assert_same_rows([tuple(r) for r in final.collect()], ref.fetchall(), final.columns)


def test_ingest_counts_quarantine_and_rerun(spark, sf01):
    src, out = _scratch(), _scratch()
    for name in TABLE_NAMES:
        read_table(spark, sf01, name).write.parquet(f"{src}/{name}.parquet")
    # Made-up broken rows: an order without customer and a payment without sequence number.
    bad_order = spark.createDataFrame([("bad-order", None, "delivered", None, None, None, None, None)], SCHEMAS["shop_orders"])
    bad_order.write.mode("append").parquet(f"{src}/shop_orders.parquet")
    first = {r.table_name: r for r in ingest_raw_exports(spark, src, out).collect()}
    con = duck_views(sf01)
    for name in TABLE_NAMES:
        rows, distinct = con.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name}").fetchone()
        extra = 1 if name == "shop_orders" else 0
        assert first[name].rows_read == rows + extra
        assert first[name].rows_rejected == extra
        assert first[name].rows_written == distinct
        assert first[name].rows_repeated == rows - distinct
    quarantine = spark.read.parquet(f"{out}/quarantine/shop_orders").collect()
    assert [(q.table_name, q.reason) for q in quarantine] == [("shop_orders", "missing: customer_id")]
    again = {r.table_name: tuple(r) for r in ingest_raw_exports(spark, src, out, resume=False).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    assert spark.read.parquet(f"{out}/tables/shop_orders").count() == first["shop_orders"].rows_written


def test_upsert_is_independent_of_split_order_and_replay(spark, sf01):
    orders = read_table(spark, sf01, "shop_orders")
    year = F.year("order_purchase_timestamp")
    pieces = [("2021", orders.filter(year == 2021)), ("2022", orders.filter(year == 2022)),
              ("rest", orders.filter((year >= 2023) | year.isNull()))]
    forward = upsert_batches(spark, _scratch(), pieces + [("again", pieces[0][1])])
    backward = upsert_batches(spark, _scratch(), list(reversed(pieces)))
    want = sorted(orders.distinct().collect())
    assert sorted(forward.collect()) == want
    assert sorted(backward.collect()) == want
    # A second run over the same folder skips committed batches and leaves the table as it was.
    table = _scratch()
    upsert_batches(spark, table, pieces[:2])
    assert sorted(upsert_batches(spark, table, pieces[:2]).collect()) == sorted(orders.filter(year < 2023).distinct().collect())
    # A later run adds the orders of a new batch.
    assert sorted(upsert_batches(spark, table, pieces[2:]).collect()) == want


def test_ingest_of_a_grown_export_writes_all_rows(spark, sf01):
    src, out = _scratch(), _scratch()
    for name in TABLE_NAMES:
        read_table(spark, sf01, name).limit(100).write.parquet(f"{src}/{name}.parquet")
    ingest_raw_exports(spark, src, out)
    read_table(spark, sf01, "shop_orders").write.mode("append").parquet(f"{src}/shop_orders.parquet")
    row = next(r for r in ingest_raw_exports(spark, src, out).collect() if r.table_name == "shop_orders")
    assert row.rows_written == read_table(spark, sf01, "shop_orders").distinct().count()


def test_reviews_csv_with_line_breaks_and_quotes(spark):
    src = _scratch()
    text = 'one "quoted" word,\nand a second line'  # made up for the test
    head = ",".join(SCHEMAS["shop_reviews"].names)
    quoted = text.replace('"', '""')
    with open(f"{src}/shop_reviews.csv", "w") as f:
        f.write(f'{head}\nr1,o1,5,title,"{quoted}",2022-01-01 00:00:00,2022-01-02 10:00:00\n')
    rows = read_table(spark, src, "shop_reviews", "csv").collect()
    assert [(r.review_id, r.review_score, r.review_comment_message) for r in rows] == [("r1", 5, text)]
    with open(f"{src}/shop_category_names.csv", "w") as f:
        f.write("product_category_name_english,product_category_name\nbooks,livros\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_table(spark, src, "shop_category_names", "csv").collect()


def test_files_and_columns_with_other_names(spark, sf01):
    src, names = _scratch(), read_table(spark, sf01, "shop_category_names")
    names.withColumnRenamed("product_category_name_english", "english").write.parquet(f"{src}/translation.parquet")
    path = f"{src}/translation.parquet"
    with pytest.raises(ValueError, match="product_category_name_english"):
        read_table(spark, src, "shop_category_names", path=path)
    t = Tables(spark, sf01, paths={"shop_category_names": path},
               columns={"shop_category_names": {"product_category_name_english": "english"}})
    assert sorted(t.category_names.collect()) == sorted(names.collect())


def test_report_run_resumes_and_replaces(spark, monkeypatch):
    base, out = _scratch(), _scratch()
    t, built = Tables(spark, base), []

    def results(_t, fail=()):
        def build(name):
            if name in fail:
                raise RuntimeError(name)
            built.append(name)
            return spark.range(2)
        return [(n, lambda n=n: build(n)) for n in ("a", "b")]

    monkeypatch.setattr(reports, "sql_report_results", lambda t: results(t, fail=("b",)))
    with pytest.raises(RuntimeError):
        reports.sql_report_run(t, out)
    monkeypatch.setattr(reports, "sql_report_results", results)
    assert [tuple(r) for r in reports.sql_report_run(t, out).collect()] == [("a", 2), ("b", 2)]
    assert built == ["a", "b"]  # the stopped run went on
    reports.sql_report_run(t, out)
    assert built == ["a", "b", "a", "b"]  # a finished one is replaced
