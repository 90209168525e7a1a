"""Fingerprints of texts as multisets of paragraphs, which can be added and subtracted.

Every paragraph is hashed to a wide vector, and the fingerprint of a text is the
sum of its paragraphs' vectors, each component modulo 2 ** 32. So the order of
paragraphs doesn't matter, and inserting or deleting one needs only its own
vector: ``added`` and ``removed`` keep a fingerprint up to date without the text.

A paragraph's vector is made of its words, so that an edited paragraph has a
vector near the old one: the paragraph as a whole and each pair of neighbouring
words add 0 or 1 to every component, by the bits of a hash. The distance of two
fingerprints then estimates how much of the texts differs. Everything is done by
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 128  # components, beside the first one, which counts
_MASK = (1 << 32) - 1
_BLANKS = r"[\x20\x09\x0B-\x0D]+"


def _pieces(paragraph: str) -> Column:
    """What a paragraph's vector is made of: itself, and each word with the next."""
    words = F.array_remove(F.split(paragraph, _BLANKS), "")
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("a"), F.slice(words, 2, F.size(words) + 1).alias("b"))
    whole = F.array(F.struct(F.col(paragraph).alias("a"), F.lit(None).cast("string").alias("b")))
    return F.concat(whole, pairs.cast("array<struct<a:string,b:string>>"))


def with_fingerprints(texts: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and ``sums``, the fingerprint of its text.

    Paragraphs end at line breaks. A null text counts as empty, which is one empty
    paragraph. Repeated rows and null ids give a row each; other columns are not
    read. Very long texts are added up piece by piece and never held as a list of
    vectors.
    """
    rows = texts.select(*keep, F.monotonically_increasing_id().alias("_row"), F.coalesce(text_column, F.lit("")).alias("_text"))
    hashed = (rows.select(*keep, "_row", F.explode(F.split("_text", "\n")).alias("_paragraph"))
              .select(*keep, "_row", F.explode(_pieces("_paragraph")).alias("_piece"))
              .select(*keep, "_row", F.xxhash64("_piece.a", "_piece.b").alias("_h0")).withColumn("_h1", F.xxhash64("_h0")))
    # Two components in a number: bits i and i + 32 of a hash are counted apart from each other.
    counted = [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1 << 32 | 1))).alias(f"_c{32 * k + i}")
               for k, h in enumerate(("_h0", "_h1")) for i in range(32)]
    summed = hashed.groupBy(*keep, "_row").agg(F.count("*").alias("_n"), *counted)
    both = F.array(*[f"_c{i}" for i in range(WIDTH // 2)])
    return summed.select(*keep, F.concat(F.array("_n"), F.transform(both, lambda c: c.bitwiseAND(F.lit(_MASK))),
                                         F.transform(both, lambda c: F.shiftrightunsigned(c, 32))).alias("sums"))


def added(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_MASK)))


def removed(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(_MASK)))


def as_text(sums: str | Column) -> Column:
    """The fingerprint as hexadecimal digits, eight for each component."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """0 to 1: about the share of two texts' pieces that both hold; 1 for equal fingerprints.

    The error is about a tenth of the share that differs.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    # A component counts one half of the pieces but for chance; what is left of it, squared, grows with the pieces.
    left = F.zip_with(a, b, lambda x, y: F.struct((2 * x - F.get(a, F.lit(0))).cast("double").alias("a"), (2 * y - F.get(b, F.lit(0))).cast("double").alias("b")))
    zero = F.struct(F.lit(0.0).alias("apart"), F.lit(0.0).alias("both"))
    sums = F.aggregate(F.slice(left, 2, WIDTH), zero, lambda s, x: F.struct(
        (s["apart"] + (x["a"] - x["b"]) * (x["a"] - x["b"])).alias("apart"), (s["both"] + x["a"] * x["a"] + x["b"] * x["b"]).alias("both")))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - sums["apart"] / F.greatest(sums["both"], F.lit(1.0))))
