"""What goes with low review scores: the words of the comments, and how orders were priced and delivered."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import calendar_days
from shoplens.operators.curves import running_totals
from shoplens.plans.common import delivered_orders, items, reviews
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import Tables

DRIVERS = ("days_late", "delivery_time", "freight", "handling_time", "lines", "price", "transit_time")


def words_of(text: str) -> set[str]:
    """The distinct runs of letters of a text, in lower case and without accents."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()
    return set("".join(c if c.isalpha() else " " for c in bare).split())


def _comment_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([list(words_of(text)) for text in batch.column(1).to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column(0), words], ["score", "words"])


def review_complaint_words(t: Tables) -> DataFrame:
    """Per word of the review titles and messages: reviews that have it, and how far their mean score is from that of all reviews with words."""
    ensure_checkpoint_dir(t.spark)
    columns = ("review_comment_title", "review_comment_message")
    texts = (reviews(t, "review_score", *columns).filter(F.col("review_score").isNotNull())
             .select(F.col("review_score").cast("long"), F.concat_ws("\n", *columns)))
    found = texts.mapInArrow(_comment_words, "score long, words array<string>").filter(F.size("words") > 0)
    # The null word stands for each review as a whole, so one pass counts both.
    counts = (found.select("score", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_review_score")).checkpoint(eager=True))
    overall = counts.filter(F.col("word").isNull()).select("avg_review_score").scalar()
    return (counts.filter(F.col("word").isNotNull())
            .select("word", "reviews", "avg_review_score", (F.col("avg_review_score") - overall).alias("score_gap")).orderBy("score_gap", "word"))


def scored_orders(t: Tables) -> DataFrame:
    """Delivered orders with all their times, a line and a review score: ``score`` and one column for each driver."""
    times = ("order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    bought, handed_over, arrived, promised = times
    goods = items(t, "price", "freight_value").groupBy("order_id").agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.count("*").alias("lines"))
    scores = reviews(t, "review_score").groupBy("order_id").agg(F.avg("review_score").alias("score")).filter(F.col("score").isNotNull())
    drivers = {"handling_time": F.timestamp_diff("MICROSECOND", F.col(bought), F.col(handed_over)),
               "transit_time": F.timestamp_diff("MICROSECOND", F.col(handed_over), F.col(arrived)),
               "delivery_time": F.timestamp_diff("MICROSECOND", F.col(bought), F.col(arrived)),
               "days_late": calendar_days(promised, arrived), **{c: F.col(c) for c in ("price", "freight", "lines")}}
    orders = delivered_orders(t, *times, require=times).join(goods, "order_id").join(scores, "order_id")
    return orders.select("score", *[value.cast("double").alias(name) for name, value in drivers.items()])


def _mean_ranks(cells: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per distinct value the mean position of its orders, along ``keys``."""
    counts = cells.groupBy(*keys).agg(F.sum("n").alias("same"))
    return (running_totals(counts, [F.col(k) for k in keys], ["same"])
            .select(*keys, (F.col("cum_same") - (F.col("same") - 1) / 2).alias(name)))


def review_score_drivers(t: Tables) -> DataFrame:
    """Spearman's rank correlation of each driver with the review score of the order, tied values sharing their mean rank.

    Orders are first counted by driver, value and score, so a value that most orders
    share, such as one line, is a few rows. Null if all values or all scores are alike.
    """
    ensure_checkpoint_dir(t.spark)
    long = scored_orders(t).unpivot("score", list(DRIVERS), "driver", "value")
    cells = long.groupBy("driver", "value", "score").agg(F.count("*").alias("n")).checkpoint(eager=True)
    # All drivers are ranked in one row of places, one driver after the other; each has as many orders.
    by_value = _mean_ranks(cells, ["driver", "value"], "value_rank")
    by_score = _mean_ranks(cells.filter(F.col("driver") == DRIVERS[0]), ["score"], "score_rank")
    orders = cells.filter(F.col("driver") == DRIVERS[0]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders")).scalar()
    before = (F.array_position(F.array(*map(F.lit, DRIVERS)), F.col("driver")) - 1) * F.col("orders")
    middle = (F.col("orders") + 1) / 2
    ranked = (cells.join(by_value, ["driver", "value"]).join(by_score, "score").withColumn("orders", orders)
              .select("driver", "n", (F.col("value_rank") - before - middle).alias("x"), (F.col("score_rank") - middle).alias("y")))
    spread = F.sqrt(F.sum(F.col("n") * F.col("x") * F.col("x"))) * F.sqrt(F.sum(F.col("n") * F.col("y") * F.col("y")))
    found = ranked.groupBy("driver").agg((F.sum(F.col("n") * F.col("x") * F.col("y")) / F.nullif(spread, F.lit(0.0))).alias("rank_correlation"))
    names = t.spark.createDataFrame([(d,) for d in DRIVERS], "driver string")
    return names.join(found, "driver", "left").select("driver", orders.alias("orders"), "rank_correlation").orderBy("driver")
