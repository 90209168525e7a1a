"""Distributed ranks, tiles and quantile bins against single-partition windows and known vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.columns import SEGMENTS, rfm_segment
from shoplens.operators.ranking import bin_by_position, global_row_number, ntile_of_position, quantile_edges, quartile_of_rank, with_previous


def _frame(spark, n, distinct, seed):
    rnd = random.Random(seed)
    rows = [(f"id{i:05d}", rnd.randrange(distinct) if rnd.random() > 0.05 else None) for i in range(n)]
    return spark.createDataFrame(rows, "id string, v int")


@pytest.mark.parametrize("n,distinct,parts", [(1, 1, 3), (7, 2, 4), (500, 3, 5), (2000, 40, 8)])
def test_global_row_number_equals_window(spark, n, distinct, parts):
    df = _frame(spark, n, distinct, n)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: (r.rn, r.n) for r in global_row_number(df, order, partitions=parts).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert {v[1] for v in got.values()} == {n}


@pytest.mark.parametrize("n", list(range(1, 14)) + [97])
def test_ntile_of_position_equals_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rn")
    got = df.select("rn", ntile_of_position("rn", F.lit(n), 4).alias("t"))
    want = df.select("rn", F.ntile(4).over(Window.orderBy("rn")).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n,expected", [(5, "11234"), (6, "112344"), (7, "1122344"), (10, "1112233444")])
def test_quartile_of_rank_matches_quantile_cut_of_ranks(spark, n, expected):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rk")
    got = "".join(str(r.q) for r in df.select(quartile_of_rank("rk", F.lit(n)).alias("q")).orderBy("rk").collect())
    assert got == expected


def test_previous_rows_cross_slices(spark):
    df = _frame(spark, 300, 3, 7)
    rows = sorted(map(tuple, df.collect()))
    got = sorted(map(tuple, with_previous(df, ["id"], ["id", "v"]).collect()))
    assert got == [(*row, *before) for row, before in zip(rows, [(None, None), *rows])]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 6, 203])
def test_bins_by_position_equal_bins_of_row_numbers(spark, n):
    df = _frame(spark, n, 4, n).checkpoint()
    order = Window.orderBy(F.col("v").asc_nulls_first(), "id")
    keys = [F.col("v"), F.col("id")]
    got = bin_by_position(df, "tile", keys, lambda rn, n: ntile_of_position(rn, n, 4))
    got = bin_by_position(got, "quartile", keys, quartile_of_rank).select("id", "tile", "quartile")
    want = df.select("id", F.ntile(4).over(order), quartile_of_rank(F.row_number().over(order), F.lit(n)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quantile_edges_are_linear_between_order_statistics(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = quantile_edges(df, "x").first()[0]
    assert np.allclose(got, np.percentile(values, [0, 25, 50, 75, 100]))


# Scores on both sides of every boundary between segments, as R, F, M.
SEGMENT_CASES = {
    "Champions": ["444", "433", "434"],
    "Loyal Customers": ["432", "441", "333", "344", "331"],
    "New Customers": ["411", "414"],
    "Potential Loyalists": ["424", "421", "324", "311"],
    "At Risk": ["221", "224", "244"],
    "Churned": ["211", "214", "121", "111", "124"],
    "Needs Attention": ["131", "144", "134"],
}


def test_segments_at_their_boundaries(spark):
    cases = {scores: name for name, some in SEGMENT_CASES.items() for scores in some}
    df = spark.createDataFrame([(s, *map(int, s)) for s in cases], "scores string, R int, F int, M int")
    assert {r.scores: r.s for r in df.select("scores", rfm_segment().alias("s")).collect()} == cases
    assert set(SEGMENT_CASES) == set(SEGMENTS)
