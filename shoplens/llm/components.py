"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouping and a join of the link table; no component is ever
gathered in one place, so its size does not matter. The number of steps grows
with the logarithm of the longest chain of links. The joins are sort-merge joins,
so that no part of the table goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (links.select(F.col("low").alias("node"), F.col("high").alias("larger"))
            .join(smallest.withColumnRenamed("high", "node").hint("merge"), "node")
            .select(F.col("larger").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = (links.join(smallest.hint("merge"), "high").filter(F.col("low") != F.col("root"))
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node that is not the smallest of its component.

    ``links`` holds undirected links between the values of columns ``a`` and
    ``b``; links from a node to itself and with nulls count for nothing.
    Smallest nodes and nodes without links are left out: they are their own root.
    """
    links = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    links = written(links, "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        links = written(_small_star(_large_star(links)), "links")
