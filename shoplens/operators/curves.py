"""Exact ROC area, ROC points and descending ranks by aggregation.

Scores are first grouped to one row per distinct score (partial aggregation,
so a score shared by a third of all rows is one row per task). Running totals
over the distinct scores use the same range-partition + slice-offset scheme
as ``global_row_number``: no single-partition window over data that grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[Column], sums: list[str], prefix: str = "cum_",
                   index: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` along ``order`` (a unique ordering of ``df``).

    Optionally ``index`` gets the 1-based position of each row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(c).over(local).alias(f"_loc_{c}") for c in sums],
                               F.count(F.lit(1)).over(local).alias("_loc_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: the offsets frame is bounded by the partition count.
    offsets = ranged.groupBy("_slice").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums],
                                           F.count(F.lit(1)).alias("_tot_n"))
    offsets = offsets.select("_slice", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                         for c in sums + ["n"]])
    out = with_local.join(F.broadcast(offsets), "_slice")
    out = out.select("*", *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sums])
    if index:
        out = out.withColumn(index, (F.col("_loc_n") + F.col("_off_n")).cast("long"))
    drop = ["_slice", "_loc_n", "_off_n"] + [f"_loc_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)


def score_counts(df: DataFrame, label: str, score: str, group: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct (group, score)."""
    keys = (group or []) + [score]
    return (df.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                  F.count_if(F.col(label) == 0).alias("neg")))


def roc_auc(df: DataFrame, label: str, score: str, group: list[str] | None = None) -> DataFrame:
    """Per group: positives, negatives and the exact ROC area (ties count one half)."""
    group = group or []
    counts = score_counts(df, label, score, group)
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(score).asc_nulls_first()]
    cum = running_totals(counts, order, ["neg"])
    if group:
        # Running negatives restart per group: subtract the totals of earlier groups.
        firsts = cum.groupBy(*group).agg(F.min(F.col("cum_neg") - F.col("neg")).alias("_start"))
        cum = cum.join(F.broadcast(firsts), group).withColumn("cum_neg", F.col("cum_neg") - F.col("_start"))
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.groupBy(*group).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"), F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*group, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points (threshold, fpr, tpr) from the origin along falling thresholds.

    Candidates are the origin and one point per distinct score; a candidate is
    kept when it is the first or last or when the step before it differs from
    the step after it (collinear points dropped).
    """
    counts = score_counts(df, label, score)
    cum = running_totals(counts, [F.col(score).desc()], ["pos", "neg"], index="idx")
    totals = counts.agg(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("N"))).scalar()
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("idx"))
    points = origin.unionByName(cum.select(F.col(score).cast("double").alias("threshold"),
                                           F.col("cum_pos").cast("long").alias("tp"),
                                           F.col("cum_neg").cast("long").alias("fp"), "idx"))
    prev = points.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = points.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    linked = points.join(prev, "idx", "left").join(nxt, "idx", "left")
    bend = ((F.col("tp_next") - F.col("tp")) != (F.col("tp") - F.col("tp_prev"))) | \
           ((F.col("fp_next") - F.col("fp")) != (F.col("fp") - F.col("fp_prev")))
    keep = F.col("tp_prev").isNull() | F.col("tp_next").isNull() | bend
    return (linked.filter(keep).withColumn("_totals", totals)
            .select("idx", "threshold",
                    (F.col("fp") / F.nullif(F.col("_totals.N").cast("double"), F.lit(0.0))).alias("fpr"),
                    (F.col("tp") / F.nullif(F.col("_totals.P").cast("double"), F.lit(0.0))).alias("tpr")))


def descending_rank(df: DataFrame, score: str, key: str, name: str = "rank") -> DataFrame:
    """RANK() by ``score`` descending (ties share the lowest rank, nulls come last), without a global window.

    Rows are ranked inside slices of the order by score and the unique ``key``, so
    a score that many rows share spans several slices. What a slice needs of those
    before it, their rows and where a shared score began, is one row per slice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    falling = F.col(score).desc_nulls_last()
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), falling, F.col(key))
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    local = (ranged.withColumn("_score", F.struct(score))
             .withColumn("_rank", F.rank().over(Window.partitionBy("_slice").orderBy(falling))))
    in_order, same_end = Window.orderBy("_slice"), Window.partitionBy("_last")
    slices = (local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.max("_rank").alias("_last_rank"),
                                          F.max("_score").alias("_first"), F.min("_score").alias("_last"))
              .withColumn("_offset", F.sum("_rows").over(in_order) - F.col("_rows"))
              .withColumn("_began", F.min(F.col("_offset") + F.col("_last_rank")).over(same_end))
              .select("_slice", "_offset", "_first", F.lag("_last").over(in_order).alias("_before"),
                      F.lag("_began").over(in_order).alias("_began")))
    carried = (F.col("_score") == F.col("_first")) & (F.col("_first") == F.col("_before"))
    rank = F.when(carried, F.col("_began")).otherwise(F.col("_offset") + F.col("_rank")).cast("long")
    return local.join(F.broadcast(slices), "_slice").select(*df.columns, rank.alias(name))
