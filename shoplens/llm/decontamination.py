"""Finding benchmark passages in documents by a prefix-filtered join of word sets.

Every benchmark item is cut into windows of consecutive words. A document holds
a window only if it holds all of its words, so it must hold the rarest: that
word, the shortest prefix of the window's words ordered by rarity that can't be
missed, is all that is joined. Positions then rule out places where the window
would start before the text or run past its end, and the rest is compared word
by word. Everything is done by DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MARK_BITS = 20  # size of the table of marks: 2 ** 20 bits, whatever the benchmark's size


def words(text: str | Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _mark(word: str | Column) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit((1 << _MARK_BITS) - 1))


def marked_in(values: DataFrame, column: str) -> "callable":
    """A test for words that may be in ``values``: never false for one that is.

    It looks up one bit of a fixed table of 2 ** 20, so what is sent to the
    tasks (128 KB) does not grow with ``values``.
    """
    slots = values.sparkSession.range(1 << (_MARK_BITS - 6)).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bits"))
    ones = values.select(F.shiftright(_mark(column), 6).alias("slot"),
                         F.call_function("shiftleft", F.lit(1).cast("long"), _mark(column).bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    table = slots.unionByName(ones).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    table = written(table.agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "bits"))), lambda s: s["bits"]).alias("bits")), "marks")
    return lambda word: F.getbit(F.get(table.scalar(), F.shiftright(_mark(word), 6).cast("int")), _mark(word).bitwiseAND(F.lit(63)).cast("int")) == 1


def item_windows(items: DataFrame, item_column: str, text_column: str, window_words: int) -> DataFrame:
    """(item, window): every run of ``window_words`` words of an item; a shorter item is one window."""
    cut = items.select(F.col(item_column).cast("string").alias("item"), words(text_column).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (cut.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), window_words).alias("window")).distinct())


def _anchored(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct windows with their rarest word (``anchor``) and its place in the window."""
    places = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "word"))
    ranked = places.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"))
    return ranked.select("window", F.xxhash64("window").alias("window_id"), F.size("window").alias("length"),
                         F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window_words: int = 10) -> DataFrame:
    """What each document shares with benchmark items.

    Returns one row per input row: the id column, ``n_words``, ``n_hit`` (words
    inside an occurrence of any window), ``n_items`` and ``items`` (the items
    with such windows, as sorted strings). Null and empty texts have no words;
    items without words and items with a null id are found nowhere. Repeated
    rows and rows with equal or null ids are looked at one by one. Other columns
    are not read.
    """
    windows = written(item_windows(items.filter(F.col(item_column).isNotNull()), item_column, item_text_column, window_words), "windows")
    vocabulary = written(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    in_benchmark = marked_in(vocabulary, "word")
    counts = (docs.select(F.explode(words(text_column)).alias("word")).filter(in_benchmark(F.col("word")))
              .groupBy("word").agg(F.count("*").alias("n")))
    anchored = written(_anchored(windows, written(counts, "counts")), "anchored")
    is_anchor = marked_in(anchored, "anchor")

    # One reading of the texts: the first row of each document for its length, and all places where a window may be.
    reach = window_words - 1
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), words(text_column).alias("words"))
    places = (texts.select("id", "row", "words", F.posexplode_outer("words").alias("at", "word"))
              .withColumn("at", F.coalesce("at", F.lit(0))).withColumn("met", F.coalesce(is_anchor(F.col("word")), F.lit(False)))
              .filter((F.col("at") == 0) | F.col("met")))
    first = F.greatest(F.col("at") - reach, F.lit(0))
    places = written(places.select("id", "row", "at", "met", F.size("words").cast("long").alias("n_words"),
                                   F.when(F.col("met"), F.col("word")).alias("word"), first.alias("first"),
                                   F.when(F.col("met"), F.slice("words", first + 1, 2 * reach + 1)).alias("around")), "places")
    start = F.col("at") - F.col("place")
    hits = (places.filter("met").join(anchored, F.col("word") == F.col("anchor"))
            .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
            .filter(F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length")) == F.col("window"))
            .select("row", start.alias("start"), (start + F.col("length")).alias("end"), "window_id"))
    hits = written(hits, "hits")

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = hits.select("row", "start", "end").distinct().withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    n_hit = covered.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).cast("long").alias("n_hit"))
    found = (hits.select("row", "window_id").distinct()
             .join(windows.select("item", F.xxhash64("window").alias("window_id")), "window_id")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (places.filter("at = 0").select("id", "row", "n_words").join(n_hit, "row", "left").join(found, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Rows that share an id go together; rows with a null id stay.
    """
    bad = contamination(docs, items, id_column, **options).filter("n_hit > 0").select(F.col(id_column).alias("_bad_id")).distinct()
    return docs.join(written(bad, "contaminated"), F.col(id_column) == F.col("_bad_id"), "left_anti")
