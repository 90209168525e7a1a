"""Global row numbers, tiles and quantile bins without a single-partition window.

``row_number()``/``ntile()`` over a window with no PARTITION BY send every row to
one task. Here the rows are range-partitioned on the full (total) ordering, so
each task holds one contiguous slice; rows are numbered inside their slice, the
slice sizes (one row per partition, a proven small size) give each slice's
offset, and offset + local position is the global row number. A hot value that
holds a third of all rows is split across slices by the unique tie-break key.

The ranged rows are checkpointed to the session's shared checkpoint folder, so
the slice sizes and the numbered rows come from one materialisation and a lost
executor cannot re-sample different range bounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_POS_MASK = (1 << _POS_BITS) - 1


def global_row_number(df: DataFrame, order: list[Column], rn: str = "rn", total: str | None = "n",
                      partitions: int | None = None) -> DataFrame:
    """Add the 1-based position ``rn`` of each row in ``order`` (and the row count ``total``).

    ``order`` must be a total order: end it with a unique key so ties are broken
    deterministically.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rowpos", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_slice", F.shiftright("_rowpos", _POS_BITS))
              .withColumn("_local", F.col("_rowpos").bitwiseAND(F.lit(_POS_MASK))))
    every = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
               .select("_slice",
                       F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                       F.sum("_size").over(every).alias("_total")))
    out = (ranged.join(F.broadcast(offsets), "_slice")
           .withColumn(rn, (F.col("_offset") + F.col("_local") + 1).cast("long")))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_rowpos", "_slice", "_local", "_offset", "_total")


def with_previous(df: DataFrame, order: list[str], columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``columns`` of the row before in ascending ``order`` (a unique one); nulls for the first row.

    Rows are taken in slices of the order; the first row of a slice gets the last
    row of the slice before, of which there is one per slice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    before = F.lag(F.struct(*columns)).over(Window.partitionBy("_slice").orderBy(*order))
    last = (ranged.groupBy("_slice").agg(F.max(F.struct(*order, F.struct(*columns).alias("_row"))).alias("_end"))
            .select("_slice", F.lag("_end._row").over(Window.orderBy("_slice")).alias("_carried")))
    return (ranged.withColumn("_before", before).join(F.broadcast(last), "_slice")
            .withColumn("_before", F.coalesce("_before", "_carried"))
            .select(*df.columns, *[F.col("_before")[c].alias(f"{prefix}{c}") for c in columns]))


def bin_by_position(df: DataFrame, name: str, keys: list[Column], bin_of: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``, the bin of each row by its position in ascending order of ``keys`` (nulls first).

    ``bin_of`` gives the bin, from 1 up, of a position among a number of rows;
    ``keys`` must end with a unique one. Only the keys are sorted and written, and
    each row is then compared with the few rows at which a bin ends. ``df`` is
    read twice, so cut its lineage first if it is costly.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    row = [k.alias(n) for k, n in zip(keys, names)]
    ranked = global_row_number(df.select(*row), [F.col(n).asc_nulls_first() for n in names], rn="_pos", total="_n")
    after = bin_of(F.col("_pos") + 1, F.col("_n"))
    ends = ranked.filter((F.col("_pos") < F.col("_n")) & (bin_of(F.col("_pos"), F.col("_n")) != after))
    # One row per bin at most.
    ends = ends.agg(F.collect_list(F.struct(after.alias("next"), F.struct(*names).alias("key"))).alias("ends")).scalar()
    passed = F.filter("_ends", lambda end: end["key"] < F.struct(*row))
    bins = F.coalesce(F.array_max(F.transform(passed, lambda end: end["next"])), F.lit(1))
    return df.withColumn("_ends", ends).withColumn(name, bins).drop("_ends")


def ntile_of_position(rn: str | Column, n: str | Column, k: int) -> Column:
    """NTILE(k) from a 1-based position: consecutive tiles, the first n mod k one row larger."""
    rn = F.col(rn) if isinstance(rn, str) else rn
    n = F.col(n) if isinstance(n, str) else n
    q = F.floor(n / k)
    m = n - q * k
    big = m * (q + 1)
    tile = (F.when(q == 0, rn)
            .when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1)
            .otherwise(m + F.floor((rn - 1 - big) / F.greatest(q, F.lit(1))) + 1))
    return tile.cast("int")


def quartile_of_rank(rank: str | Column, n: str | Column) -> Column:
    """Quartile bin 1..4 of a rank among 1..n, with edges 1 + j(n-1)/4 and right-closed bins.

    This is binning ranks at their own quantiles, as quantile-cut of first-ranks
    does; exact integer arithmetic avoids float edge errors.
    """
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    steps = (rank - 1) * 4
    span = n - 1
    return (F.when(steps <= span, 1).when(steps <= span * 2, 2)
            .when(steps <= span * 3, 3).otherwise(4)).cast("int")


def quantile_edges(df: DataFrame, column: str, probs: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0),
                   alias: str = "edges") -> DataFrame:
    """One-row frame with the exact quantiles of ``column`` (linear between order statistics).

    Spark's exact ``percentile`` keeps a count per distinct value, so its memory
    follows the number of distinct values (days, here), not the number of rows.
    """
    return df.agg(F.percentile(F.col(column).cast("double"), list(probs)).alias(alias))
