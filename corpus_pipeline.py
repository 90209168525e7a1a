"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns: toxic ones are rejected, lines that many documents share
are dropped, one document of each group of near copies stays, documents that
hold benchmark passages go, and the rest is repeated or thinned so that each
source comes near its share. ``run`` writes what a stage returns below the
shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import without_contaminated
from shoplens.llm.lines import drop_repeated_lines
from shoplens.llm.mixing import mix_sources
from shoplens.llm.simhash import without_near_copies
from shoplens.llm.storage import read_table, written
from shoplens.llm.toxicity import fit_toxicity, without_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn toxicity from the labels and keep the documents that score below one half."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        chars = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ by two bits or fewer."""
    return without_near_copies(docs, shingle_words=3, max_distance=2)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without ten words in a row from a benchmark item."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents so that each source comes near its share of all words."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", keep_first_copies),
    ("decontamination", reject_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
