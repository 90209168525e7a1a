"""The operations applied to a folder of Parquet tables, one result table each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import chat, decontamination, embeddings, language, lines, mixing, multisets, ngrams, simhash, toxicity, warc
from shoplens.llm.storage import read_table, written


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of four of five folds."""
    docs, held_out = read_table(spark, base_dir, "documents").select("doc_id", "text"), _fold(5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learnt from three of four folds."""
    docs, held_out = read_table(spark, base_dir, "documents"), _fold(4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    return language.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    plan = mixing.mixing_plan(read_table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def line_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses because many share them, and a digest of what is left."""
    kept = lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of each document under a language model of six of seven folds."""
    docs, held_out = read_table(spark, base_dir, "documents"), _fold(7) == 2
    scored = ngrams.score_ngrams(docs, ngrams.fit_ngrams(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of each embedding among those with a cosine of 0.95 or more."""
    return embeddings.embedding_groups(read_table(spark, base_dir, "embeddings"), threshold=0.95)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all web pages to WARC archives and return what a reader finds in them."""
    archives = warc.write_archives(read_table(spark, base_dir, "pages"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Write all conversations in the chat format and return digests of what a parser reads back."""
    return chat.conversation_digests(written(chat.format_turns(conversations), "conversations"))


def edit_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts before and after an edit, and how like each is to its edited form and to the next text.

    ``texts`` has doc_id, next_id, text and edited.
    """
    form = lambda name, value: F.struct(F.lit(name).alias("form"), F.col(value).alias("text"))
    forms = texts.select("doc_id", "next_id", F.explode(F.array(form("own", "text"), form("edited", "edited"))).alias("one"))
    forms = forms.select("doc_id", "next_id", F.col("one.form").alias("form"), F.char_length("one.text").alias("chars"),
                         F.when(F.col("one.form") == "edited", F.sha2("one.text", 256)).alias("sha256"), F.col("one.text").alias("text"))
    prints = written(multisets.with_fingerprints(forms, keep=("doc_id", "next_id", "form", "chars", "sha256")), "fingerprints")
    own, edited = (prints.filter(F.col("form") == form) for form in ("own", "edited"))
    joined = (own.select("doc_id", "next_id", F.col("chars").cast("long").alias("n_chars"), "sums")
              .join(edited.select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("sums").alias("edited_sums")), "doc_id")
              .join(own.select(F.col("doc_id").alias("next_id"), F.col("sums").alias("next_sums")), "next_id"))
    return joined.select("doc_id", "n_chars", "edited_sha256", multisets.as_text("sums").alias("fingerprint"),
                         multisets.as_text("edited_sums").alias("edited_fingerprint"),
                         multisets.likeness("sums", "edited_sums").alias("near_edited"), multisets.likeness("sums", "next_sums").alias("near_next"))
