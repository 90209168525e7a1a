"""Which product categories the same persons buy, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.common import accounts, delivered_orders, items
from shoplens.sources.tables import Tables

PERSON = "customer_unique_id"


def category_sets(t: Tables) -> DataFrame:
    """The categories that each person has had delivered, sorted; few however much a person buys."""
    return (delivered_orders(t, "customer_id").join(accounts(t, PERSON), "customer_id").select("order_id", PERSON)
            .join(items(t, "product_id").select("order_id", "product_id"), "order_id")
            .join(t.products.select("product_id", F.col("product_category_name").alias("category")).filter(F.col("category").isNotNull()), "product_id")
            .groupBy(PERSON).agg(F.array_sort(F.collect_set("category")).alias("categories")))


def _pairs(sets: DataFrame) -> DataFrame:
    """Per ordered pair of categories: persons with both, with each one, and with any category.

    Persons with equal sets of categories are counted to one row, and pairs are made of these sets only.
    """
    baskets = sets.groupBy("categories").agg(F.count("*").alias("persons"))
    everyone = baskets.agg(F.sum("persons")).scalar()
    pairs = (baskets.select("persons", "categories", F.explode("categories").alias("category_a"))
             .select("persons", "category_a", F.explode("categories").alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("persons").alias("persons_both")))
    # A category with itself: the persons that have it.
    own = pairs.filter(F.col("category_a") == F.col("category_b"))
    return (pairs.filter(F.col("category_a") != F.col("category_b"))
            .join(own.select("category_a", F.col("persons_both").alias("persons_a")), "category_a")
            .join(own.select("category_b", F.col("persons_both").alias("persons_b")), "category_b")
            .withColumn("everyone", everyone).withColumn("confidence", F.col("persons_both") / F.col("persons_a")))


def category_affinity(t: Tables) -> DataFrame:
    """Per ordered pair of categories that someone has bought both of: persons, confidence and lift."""
    return (_pairs(category_sets(t))
            .select("category_a", "category_b", "persons_both", "persons_a", "confidence",
                    (F.col("confidence") / (F.col("persons_b") / F.col("everyone"))).alias("lift"))
            .orderBy("category_a", "category_b"))


def winback_offers(t: Tables, targets: DataFrame, offers: int = 3) -> DataFrame:
    """Up to ``offers`` categories for each person of the campaigns that persons like it also bought.

    ``targets`` has the persons and their ``campaign``. A category is offered to
    those who don't have it, if one that they have leads to it: more of its buyers
    bought the other than of all persons. The pair with the highest confidence
    counts, and of equal ones the first by name. What to offer depends on the set
    of categories alone, so it is found once for each set, not for each person.
    """
    sets = category_sets(t).checkpoint(eager=True)
    count = lambda name: F.col(name).cast("decimal(19,0)")
    leading = _pairs(sets).filter(count("persons_both") * count("everyone") > count("persons_a") * count("persons_b"))
    chosen = targets.select(PERSON, "campaign").join(sets, PERSON).checkpoint(eager=True)
    best = (chosen.select("categories").distinct().select("categories", F.explode("categories").alias("category_a"))
            .join(leading, "category_a").filter(~F.array_contains("categories", F.col("category_b")))
            .groupBy("categories", "category_b").agg(F.min(F.struct((-F.col("confidence")).alias("order"), "category_a")).alias("pair")))
    # One entry per category at most.
    ranked = best.groupBy("categories").agg(F.slice(F.array_sort(F.collect_list(
        F.struct("pair.order", F.col("category_b").alias("category"), F.col("pair.category_a").alias("because_of")))), 1, offers).alias("offers"))
    return (chosen.join(ranked, "categories").select(PERSON, "campaign", F.posexplode("offers").alias("at", "offer"))
            .select(PERSON, "campaign", (F.col("at") + 1).alias("offer_rank"), "offer.category", "offer.because_of",
                    (-F.col("offer.order")).alias("confidence")))
