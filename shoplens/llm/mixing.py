"""Mixing sources to target weights by repeating and thinning documents.

The words of each source are added up, every source gets a target and from it a
repetition rate. A document is then emitted floor(rate) times, and once more
with a probability equal to the rest of the rate, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written
from shoplens.operators.ranking import global_row_number

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the ``weights`` in turn."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], total=None)
    turn = F.pmod(F.col("rn") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("rn")


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target``: the words to take from each source (``source_size``, ``weight``).

    The targets share all words in proportion to the weights, but none exceeds
    ``max_repeats`` times its source; what is cut off is shared out again among
    the others until none is above. Each round reads two sums.
    """
    most, due = F.col("source_size") * F.lit(max_repeats), None
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.lit(share) * F.col("weight") > most
        cut, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        now = max(share, (total - (cut or 0.0)) / weight) if weight else share
        due = F.least(most, F.lit(now) * F.col("weight"))
        if now == share or not weight:
            return sources.withColumn("target", due.cast("double"))
        share = now


def copies_of(rate: Column, key: Column, seed: int) -> Column:
    """floor(rate), and one more with the rest of the rate as probability, by a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mixing_plan(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id column, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``. A null text has size 0 and a
    null source is a source like any other. Rows with equal ids share one draw.
    Sources without words have target 0 and give no copies. Reruns agree. Other
    columns are not read.
    """
    sized = written(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                word_count(text_column).alias("size")), "sizes")
    sources = source_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    targets = written(source_targets(written(sources, "sources"), max_repeats), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select(F.col("id").alias(id_column), F.col("d.source").alias("source"), "size", "source_size", "target",
                    copies_of(rate, F.col("id"), seed).alias("copies")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: every row as often as ``mixing_plan`` says, with all its columns.

    Ids should be unique; rows that share an id are each taken as often as one
    of them. Rows with a null id follow their own plan too.
    """
    plan = (mixing_plan(docs, id_column, **options).filter("copies > 0")
            .groupBy(F.col(id_column).alias("_plan_id")).agg(F.max("copies").alias("_copies")))
    return (docs.join(plan, F.col(id_column).eqNullSafe(F.col("_plan_id")))
            .withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .drop("_plan_id", "_copies"))
