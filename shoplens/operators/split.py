"""Exact, reproducible stratified train/test split.

Per label the test count is floor or ceil of fraction * count, and the total
is ceil(fraction * n): every label first gets the floor, and the remaining
places go to the labels with the largest fractional parts. Within a label the
rows are ordered by a seeded hash of the id, and the first ones are the test
rows; positions come from ``global_row_number`` so no label is one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_row_number


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float = 0.2,
                     seed: int = 42, flag: str = "is_test") -> DataFrame:
    frac = Fraction(test_fraction).limit_denominator(10_000)
    num, den = frac.numerator, frac.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    # One row per label value: windows over this frame are small.
    every = Window.partitionBy()
    quota = (counts
             .withColumn("_floor", F.floor(F.col("_nc") * num / den))
             .withColumn("_rem", (F.col("_nc") * num) % den)
             .withColumn("_total", F.floor((F.sum("_nc").over(every) * num + den - 1) / den))
             .withColumn("_extra", F.col("_total") - F.sum("_floor").over(every))
             .withColumn("_pick", F.row_number().over(Window.orderBy(F.desc("_rem"), F.asc_nulls_first(label))))
             .withColumn("_quota", F.col("_floor") + F.when((F.col("_rem") > 0) & (F.col("_pick") <= F.col("_extra")), 1)
                         .otherwise(0))
             .withColumn("_start", F.coalesce(F.sum("_nc").over(
                 Window.orderBy(F.asc_nulls_first(label)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(label, "_quota", "_start"))
    keyed = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    ranked = global_row_number(keyed, [F.col(label).asc_nulls_first(), F.col("_h").asc(), F.col(id_col).asc()],
                               rn="_pos", total=None)
    return (ranked.join(F.broadcast(quota), label)
            .withColumn(flag, (F.col("_pos") - F.col("_start")) <= F.col("_quota"))
            .drop("_h", "_pos", "_quota", "_start"))
