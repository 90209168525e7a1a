"""CSV exports loaded into a database: text as it was, bad headers refused, tables replaced on a rerun."""

from __future__ import annotations

import csv
import tempfile
import uuid

import pytest

from shoplens.plans.revenue import monthly_revenue_growth
from shoplens.sources.database import column_profile, database_profile, load_database
from shoplens.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table, table_path


def _write(path: str, names: list[str], rows: list[tuple]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(names)
        out.writerows([["" if v is None else v for v in row] for row in rows])


@pytest.fixture
def exports(spark, sf01):
    """All tables as CSV files, with their columns in reverse order."""
    folder = tempfile.mkdtemp(prefix="shoplens-test-")
    for name in TABLE_NAMES:
        table = read_table(spark, sf01, name).select(*reversed(SCHEMAS[name].names))
        _write(table_path(folder, name, "csv"), table.columns, table.collect())
    return folder


def _name() -> str:
    return f"shop_{uuid.uuid4().hex[:8]}"


def test_database_holds_the_exports(spark, sf01, exports):
    database = _name()
    load_database(spark, exports, database)
    t = Tables.from_database(spark, database)
    for name in TABLE_NAMES:
        want = read_table(spark, sf01, name)
        if name == "shop_reviews":
            want = want.replace("", None)
        assert t.table(name).schema == want.schema
        assert t.table(name).exceptAll(want).count() == want.exceptAll(t.table(name)).count() == 0
    assert monthly_revenue_growth(t).collect() == monthly_revenue_growth(Tables(spark, sf01)).collect()

    # Grown exports replace the tables; the profile counts what is there now.
    texts = ['a "quoted", word', " two\nlines ", "cr\r\nlf", "NA", "null", "\\", "\\\"", "émoji 😀", "#x", "'", ""]  # made up for the test
    reviews = [(f"r{i}", f"o{i}", 5, None, text, "2022-01-01 00:00:00", "2022-01-01 00:00:00.000001") for i, text in enumerate(texts)]
    _write(f"{exports}/shop_reviews.csv", SCHEMAS["shop_reviews"].names, reviews)
    before = spark.table(f"{database}.shop_reviews")
    load_database(spark, exports, database)
    assert [r[0] for r in spark.table(f"{database}.shop_reviews").orderBy("order_id").select("review_comment_message").collect()] \
        == [t or None for _, t in sorted((f"o{i}", t) for i, t in enumerate(texts))]
    assert before.count() == read_table(spark, sf01, "shop_reviews").count()  # a query that had begun keeps its rows
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in database_profile(spark, database).collect()}
    assert len(profile) == sum(len(s) for s in SCHEMAS.values())
    assert profile["shop_reviews", "review_comment_message"] == (11, 10, 10, sum(map(len, texts)))
    assert profile["shop_reviews", "review_comment_title"] == (11, 0, 0, 0) and profile["shop_reviews", "review_score"] == (11, 11, 1, 0)
    assert profile["shop_reviews", "review_answer_timestamp"] == (11, 11, 1, 0)


def test_headers_and_names(spark, exports):
    database, moved = _name(), f"{exports}/translation.csv"
    _write(moved, ["english", "product_category_name"], [("books", "livros")])
    with pytest.raises(ValueError, match="english"):
        load_database(spark, exports, database, paths={"shop_category_names": moved})
    assert not spark.catalog.databaseExists(database)  # nothing is loaded beside a bad export
    load_database(spark, exports, database, paths={"shop_category_names": moved},
                  columns={"shop_category_names": {"product_category_name_english": "english"}})
    assert [tuple(r) for r in spark.table(f"{database}.shop_category_names").collect()] == [("livros", "books")]
    _write(moved, ["product_category_name"], [("livros",)])
    with pytest.raises(ValueError, match="product_category_name_english"):
        load_database(spark, exports, database, paths={"shop_category_names": moved})


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMAS["shop_category_names"])
    assert sorted(tuple(r) for r in column_profile("x", empty).collect()) == [("x", c, 0, 0, 0, 0) for c in sorted(empty.columns)]
