"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

A fingerprint has 64 bits. For a distance of at most k bits it is cut into
k // 2 + 1 segments, so that in a linked pair one segment differs by one bit at
most. Each segment is indexed once for every bit position, with that bit left
out (its deletion variants); linked fingerprints meet under an equal variant,
and the distance of those that meet is verified.

Equal fingerprints are one entry of the index. A variant shared by many
different fingerprints would give a number of pairs that grows with its square;
such fingerprints are linked through the points around them instead: two lie
within k bits of each other exactly if they share a point close enough to both.
That takes a fixed number of rows for each fingerprint and loses no link.

Joins ask for a sort-merge join: Spark's estimate of a table's size leaves out
what ``explode`` adds, so it would send large tables to every worker by way of
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import written

BITS = 64
HASH_SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z counts as a-z. A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    last = starts[min(shingle_words, len(words)):]  # where the word after a shingle starts
    ones, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(last), _CHUNK):
        hashes = [digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts[i:i + _CHUNK], last[i:i + _CHUNK])]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    ids = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return ids.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, print long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def deletion_variants(print_column: str, max_distance: int) -> Column:
    """An array of hashed keys: each segment of the fingerprint with one of its bits left out."""
    parts = max_distance // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            keys.append(F.xxhash64(F.lit(bit), F.col(print_column).bitwiseAND(F.lit(_signed(segment & ~(1 << bit))))))
    return F.array(*keys)


def _around(print_column: str, max_distance: int) -> Column:
    """The points within half of ``max_distance`` (rounded up), each with its distance."""
    flips = [(n, _signed(sum(1 << b for b in bits))) for n in range((max_distance + 1) // 2 + 1)
             for bits in combinations(range(BITS), n)]
    return F.array(*[F.struct(F.lit(n).alias("far"), F.col(print_column).bitwiseXOR(F.lit(mask)).alias("point"))
                     for n, mask in flips])


def _links_around(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all of ``prints`` within ``max_distance``, without listing all pairs.

    Around a point, every fingerprint within half the distance (rounded down)
    is close enough to all others found there; those farther out are only close
    enough to these. So all of them link to the smallest of the closer ones.
    """
    points = (prints.select("print", F.explode(_around("print", max_distance)).alias("p"))
              .select("print", "p.far", "p.point"))
    centres = (points.filter(F.col("far") <= max_distance // 2)
               .groupBy("point").agg(F.min("print").alias("centre"), F.count("*").alias("n")))
    if max_distance % 2 == 0:
        centres = centres.filter("n > 1")
    return points.join(centres.hint("merge"), "point").filter("print != centre").select(F.col("print").alias("a"), F.col("centre").alias("b"))


def fingerprint_links(prints: DataFrame, max_distance: int, pairs_up_to: int = 8) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) at ``max_distance`` bits or fewer.

    Variants shared by up to ``pairs_up_to`` fingerprints are joined pair by
    pair; larger groups are linked through the points around them.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    variants = prints.select("print", F.explode(deletion_variants("print", max_distance)).alias("variant"))
    shared = variants.groupBy("variant").agg(F.count("*").alias("n")).filter("n > 1")
    met = written(variants.join(shared.hint("merge"), "variant"), "variants")
    few = met.filter(F.col("n") <= pairs_up_to)
    pairs = (few.select("variant", F.col("print").alias("a"))
             .join(few.select("variant", F.col("print").alias("b")).hint("merge"), "variant")
             .filter("a < b")
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))
    crowded = met.filter(F.col("n") > pairs_up_to).select("print").distinct()
    return pairs.unionByName(_links_around(crowded, max_distance))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_distance`` bits or fewer, directly or in a chain.

    Returns one row per input row: the id column, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id of the group. A null or
    empty text, or one of white space only, has fingerprint zero and is grouped
    like any other. Null ids keep their row and are never a group's smallest id,
    unless the group has no other (then ``component_id`` is null). Repeated rows
    are repeated in the result; other columns are not read.
    """
    prints = written(with_fingerprints(docs, id_column, text_column, shingle_words), "prints")
    distinct = written(prints.groupBy("print").agg(F.min("id").alias("first_id")), "prints")
    roots = connected_components(fingerprint_links(distinct.select("print"), max_distance), "a", "b")
    rooted = (distinct.join(roots.withColumnRenamed("node", "print").hint("merge"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(rooted.join(smallest.hint("merge"), "root").select("print", "component_id"), "groups")
    return prints.join(groups.hint("merge"), "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One document of each group of ``simhash_groups``: that with the smallest id, with all its columns.

    Rows that share an id are one document, so one of them stays. Rows with a
    null id can't be told apart and all stay.
    """
    first = (simhash_groups(docs, id_column, **options).filter(F.col(id_column) == F.col("component_id"))
             .select(F.col(id_column).alias("_first_id")).distinct())
    kept = docs.join(written(first, "firsts").hint("merge"), F.col(id_column) == F.col("_first_id"), "left_semi")
    return kept.dropDuplicates([id_column]).unionByName(docs.filter(F.col(id_column).isNull()))
