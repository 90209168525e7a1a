"""Scoring texts with a two-word language model held in a log-frequency Bloom filter.

Training counts words and pairs of neighbouring words over the whole corpus.
A count is quantised to a level, and the filter holds the entries (n-gram, 1) up
to (n-gram, level). To read a count, a task asks for level after level until one
is missing. The probability of a word after another mixes the pair's count with
the word's own (Dirichlet smoothing).

The filter takes 12 bits for an entry, so about one question in a hundred about
a missing entry is answered wrongly, whatever the size of the corpus. It is sent
to the tasks in parts of bounded size. A task reads its texts once, some megabytes
at a time, and asks one part after the other about them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

END = b"\xff"  # ends every text and comes before every first word; no UTF-8 text holds it
BLANK = b"\x20\x09\x0a\x0b\x0c\x0d"
SLOT_BITS = 12
BITS_PER_ENTRY, PROBES = 12, 3
LEVELS = np.unique(np.ceil(np.sqrt(2.0) ** np.arange(100))).astype(np.int64)  # the smallest count of each level
COUNTS = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2])  # the count that a level stands for
_PIECE = 1 << 21  # bytes of text hashed together
_PIECES = 12  # at most so many pieces are looked up together, to load the parts of a large filter less often


def _mixed(a: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return a ^ (a >> np.uint64(32))


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about two megabytes of text, or one longer text."""
    for batch in batches:
        start, held = 0, 0
        for i, text in enumerate(batch.column(column)):
            held += len(text.as_buffer() or b"") if text.is_valid else 0
            if held >= _PIECE:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


class _Words:
    """Hashes of words as sums of a number per byte times a power of ``STEP``, found for all words of a piece at once.

    A-Z have the numbers of a-z, and blanks have none.
    """

    STEP = 0x9E3779B97F4A7C13

    def __init__(self) -> None:
        self.codes = np.random.default_rng(3).integers(1, 1 << 63, 256).astype(np.uint64)
        self.codes[ord("A"):ord("Z") + 1] = self.codes[ord("a"):ord("z") + 1]
        self.codes[list(BLANK)] = 0
        self.powers = self.inverse = np.ones(0, np.uint64)

    def _reach(self, length: int) -> None:
        if length > len(self.powers):
            step = np.array([self.STEP, pow(self.STEP, -1, 1 << 64)], np.uint64)
            self.powers, self.inverse = (np.cumprod(np.full(length, x, np.uint64)) for x in step)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all tokens, of the token before each, and the number of tokens of each text."""
        texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        data = np.frombuffer((b" " + END + b" ").join([*texts, b""]), np.uint8)
        self._reach(len(data))
        codes = self.codes[data]
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers[:len(data)])])
        words = _mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        last = np.flatnonzero(data[starts] == END[0])
        return words, np.concatenate([words[-1:], words[:-1]]), np.diff(last, prepend=-1)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _counted(texts: DataFrame) -> DataFrame:
    """Counts of each task's n-grams, packed by slot (the first bits of an n-gram's hash)."""

    def packed(kind: int, found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        edges = np.searchsorted(keys >> np.uint64(64 - SLOT_BITS), np.arange((1 << SLOT_BITS) + 1))
        blobs = [pa.Array.from_buffers(pa.binary(), 1 << SLOT_BITS, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
                 for values in (keys, counts.astype(np.int32))]
        slots = pa.array(np.arange(1 << SLOT_BITS, dtype=np.int32))
        out = pa.RecordBatch.from_arrays([slots, pa.array(np.full(1 << SLOT_BITS, kind, np.int32)), *blobs], ["slot", "kind", "keys", "counts"])
        return out.filter(pa.array(np.diff(edges) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, words, pairs = _Words(), 0, [], []
        for piece in _pieces(batches, 0):
            now, before, _ = hashes.tokens(piece.column(0))
            words.append(now)
            pairs.append(_pairs(before, now))
            held += len(now)
            if held >= 4_000_000:
                yield packed(1, words)
                yield packed(2, pairs)
                held, words, pairs = 0, [], []
        if held:
            yield packed(1, words)
            yield packed(2, pairs)

    return texts.mapInArrow(run, "slot int, kind int, keys binary, counts binary")


def _places(keys: np.ndarray, level: int | np.ndarray, size: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits of entries (n-gram, level) in a slot's part of the filter, which has ``size`` bits."""
    mixed, low = _mixed(keys + np.uint64(0xA0761D6478BD642F) * np.asarray(level, np.uint64)), np.uint64(0xFFFFFFFF)
    for i in range(PROBES):
        yield (((mixed & low) + np.uint64(i) * (mixed >> np.uint64(32)) & low) * np.asarray(size, np.uint64)) >> np.uint64(32)


def _slot_filter(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> bytes:
    keys, counts = (np.concatenate([x[i] for x in found.values()]) for i in (0, 1))
    levels = np.searchsorted(LEVELS, counts, side="right")
    bits = np.zeros(-(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8, dtype=bool)
    for level in range(1, int(levels.max()) + 1):
        for places in _places(keys[levels >= level], level, len(bits)):
            bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _merged(packed: DataFrame) -> DataFrame:
    """One row per slot: its part of the filter, and the exact counts of its words."""

    def row(slot: int, parts: dict[int, list[tuple[bytes, bytes]]]) -> pa.RecordBatch:
        found = {kind: _sums(np.frombuffer(b"".join(k for k, _ in some), np.uint64), np.frombuffer(b"".join(c for _, c in some), np.int32).astype(np.int64))
                 for kind, some in parts.items()}
        words, counts = found.get(1, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        return pa.RecordBatch.from_arrays(
            [pa.array([slot], pa.int32()), pa.array([_slot_filter(found)], pa.binary()), pa.array([words.view(np.int64)], pa.list_(pa.int64())),
             pa.array([counts], pa.list_(pa.int64()))], ["slot", "bits", "words", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, {}
        for batch in batches:
            for slot, kind, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if slot != now:
                    if parts:
                        yield row(now, parts)
                    now, parts = slot, {}
                parts.setdefault(kind, []).append((keys, counts))
        if parts:
            yield row(now, parts)

    return (packed.repartition("slot").sortWithinPartitions("slot")
            .mapInArrow(run, "slot int, bits binary, words array<long>, counts array<long>"))


@dataclass
class NgramModel:
    slots: DataFrame  # slot, bits: the filter
    vocabulary: DataFrame  # word (its hash), n
    tokens: int
    distinct: int
    strength: float


def fit_ngrams(docs: DataFrame, text_column: str = "text", strength: float = 50.0) -> NgramModel:
    """Count words and pairs of all texts; null ones count as empty.

    ``strength`` is how many occurrences of a word the smoothing counts for as
    much as what was seen after it.
    """
    merged = written(_merged(_counted(docs.select(text_column))), "ngrams")
    vocabulary = written(merged.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n")), "vocabulary")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return NgramModel(merged.select("slot", "bits"), vocabulary, tokens, distinct, strength)


@dataclass
class FilterPart:
    """The filter of the slots from ``first`` on; ``edges`` are where each one's bytes start and end."""

    first: int
    edges: np.ndarray
    data: bytes

    def span(self, keys: np.ndarray) -> slice:
        """Which of some sorted n-grams belong to this part."""
        after = self.first + len(self.edges) - 1
        low, high = (np.uint64(x) for x in (self.first << 64 - SLOT_BITS, (after << 64 - SLOT_BITS) - 1))
        return slice(np.searchsorted(keys, low), np.searchsorted(keys, high, side="right"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram, by asking for one after the other; 0 for those of other parts."""
        out, bits = np.zeros(len(keys), dtype=np.uint8), np.frombuffer(self.data, np.uint8)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64) - self.first
        left = np.flatnonzero((slot >= 0) & (slot < len(self.edges) - 1))
        start, size = self.edges[slot[left]], np.diff(self.edges)[slot[left]] * 8
        left, start, size = (x[size > 0] for x in (left, start, size))
        for level in range(1, len(COUNTS)):
            alive = np.arange(len(left))
            for places in _places(keys[left], level, size):
                place = places[alive].astype(np.int64)
                alive = alive[(bits[start[alive] + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 == 1]
            left, start, size = left[alive], start[alive], size[alive]
            if not len(left):
                break
            out[left] = level
        return out


def _filter_part(slots: DataFrame, first: int, after: int) -> FilterPart:
    """The filter of the slots from ``first`` to before ``after``."""
    sizes, data = np.zeros(after - first, np.int64), []
    for row in slots.filter(F.col("slot").between(first, after - 1)).orderBy("slot").toLocalIterator():
        sizes[row.slot - first] = len(row.bits)
        data.append(bytes(row.bits))
    return FilterPart(first, np.concatenate([[0], np.cumsum(sizes)]), b"".join(data))


def _log_probability(words: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, model: tuple[int, int, float]) -> np.ndarray:
    """The sum over each text's tokens, from the levels of words and of pairs."""
    tokens, distinct, strength = model
    seen, before = COUNTS[words], COUNTS[np.concatenate([words[-1:], words[:-1]])]  # a text's first word follows an end, as its last is one
    together = np.minimum(COUNTS[pairs], np.minimum(seen, before))
    p = (together + strength * (seen + 1) / (tokens + distinct + 1)) / (before + strength)
    return np.add.reduceat(np.log10(p), np.cumsum(sizes) - sizes)


def _part(sent: Broadcast, alone: bool) -> FilterPart:
    """A part of the filter; ``value`` would keep each in memory, so only one that is alone is taken from there."""
    path = getattr(sent, "_path", None)  # unset where Spark encrypts what it sends
    return sent.value if alone or not path else sent.load_from_path(path)


def _scored(texts: DataFrame, parts: list[Broadcast], frequent: Broadcast, model: tuple[int, int, float]) -> DataFrame:
    """Scores of texts, and the words that are not among the ``frequent`` ones."""
    log_total = np.log10(model[0] + model[1] + 1)

    def scored(held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, (words, pairs, sizes) = pa.concat_arrays([h[0] for h in held]), (np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
        (common, counts), ends = frequent.value, np.cumsum(sizes)
        distinct, inverse = np.unique(words, return_inverse=True)
        pairs, pair_inverse = np.unique(pairs, return_inverse=True)
        word_levels, pair_levels = np.zeros(len(distinct), np.uint8), np.zeros(len(pairs), np.uint8)
        for sent in parts:
            part = _part(sent, len(parts) == 1)
            for keys, levels in ((distinct, word_levels), (pairs, pair_levels)):
                span = part.span(keys)
                levels[span] = part.levels(keys[span])
            del part  # before the next one is loaded
        at = np.minimum(np.searchsorted(common, distinct), max(0, len(common) - 1))
        is_common = common[at] == distinct if len(common) else np.zeros(len(distinct), bool)
        base = np.where(is_common, np.log10((counts[at] if len(counts) else at) + 1) - log_total, 0.0)[inverse]
        is_common = is_common[inverse]
        rare = [words[b - n:b][~is_common[b - n:b]].view(np.int64) for b, n in zip(ends, sizes)]
        score = _log_probability(word_levels[inverse], pair_levels[pair_inverse], sizes, model)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(np.add.reduceat(base, ends - sizes)), pa.array(rare, pa.list_(pa.int64())), pa.array(score)],
            ["id", "n_tokens", "base", "rare", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = _Words(), []
        for piece in _pieces(batches, 1):
            words, before, sizes = hashes.tokens(piece.column(1))
            held.append((piece.column(0), words, _pairs(before, words), sizes))
            if len(held) >= min(len(parts), _PIECES):
                yield scored(held)
                held = []
        if held:
            yield scored(held)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, base double, rare array<long>, score double")


def score_ngrams(docs: DataFrame, model: NgramModel, id_column: str = "doc_id", text_column: str = "text",
                 max_filter_bytes: int = 96 << 20, frequent_words: int = 1 << 18) -> DataFrame:
    """Log10 probabilities of texts: one row per input row.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (exact counts of single
    words, one added to each) and ``score`` (the model's). Null and empty texts
    are one end. Other columns are not read, and ids need not be unique. The
    exact counts of the ``frequent_words`` most frequent words are sent to the
    tasks; all others are joined.
    """
    spark = docs.sparkSession
    top = model.vocabulary.orderBy(F.desc("n"), "word").limit(frequent_words).toPandas()
    keys = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    frequent = spark.sparkContext.broadcast((keys[order], top["n"].to_numpy(np.int64)[order]))
    slots, size = 1 << SLOT_BITS, model.slots.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    edges = np.linspace(0, slots, min(slots, size // max_filter_bytes + 1) + 1).astype(int).tolist()  # slots are of equal size, but for chance
    parts = [spark.sparkContext.broadcast(_filter_part(model.slots, *span)) for span in zip(edges, edges[1:])]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = _scored(texts, parts, frequent, (model.tokens, model.distinct, model.strength))
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    for sent in (*parts, frequent):
        sent.destroy()

    total = F.lit(float(model.tokens + model.distinct + 1))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(model.vocabulary.hint("merge"), "word", "left").groupBy("row")
            .agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / total)).alias("rare_base"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    return scored.join(rare.hint("merge"), "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")
