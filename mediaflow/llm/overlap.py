"""Benchmark decontamination by spaced-seed hashing.

A seed is a hash of chosen words of a short window; the words between them may differ. The first
two ``SEEDS`` together hit every stretch of 12 or more words of which four in five are equal; the
others hit the shorter stretches that count for items of less than ``SHORT_ITEM`` words. Seeds of
documents and benchmark items are joined, and each hit is verified by comparing the two texts
word by word along that alignment.

Most windows of a corpus match nothing. A bitmap of the benchmark's seeds, of bounded size, stops
them inside the scan, so only windows that are nearly sure to match are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches
from mediaflow.sources.tables import table_path

SEEDS = ("11111", "111011", "1111", "10111", "11011", "11101")  # 1: the word counts, 0: it is ignored
LONG_SEEDS = 2  # so many of them serve items of any length
SHORT_ITEM, LEAST_ITEM = 14, 5  # words; items below the first take all seeds, below the second none
SHARED_WORDS = 13  # a match of so many words counts even where the item is longer
SIMILARITY = 0.8
MAX_BITS = 26  # the bitmap has at most 2 ** MAX_BITS bits, 8 MB
BLOCK = 1 << 20  # bytes of text hashed at once

# Case and punctuation do not count: letters and digits stay, all other ASCII becomes a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """Hashes all words of a text at once, as differences of a running polynomial hash."""

    def __init__(self):
        self.letters = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.up, self.down = _powers(BASE), _powers(pow(BASE, -1, 2**64))

    def hashes(self, text: str | None) -> np.ndarray:
        """One 64-bit hash per word; equal words have equal hashes wherever they stand."""
        data = (text or "").lower().encode("utf-8", "surrogatepass").translate(PLAIN)
        found, at = [np.empty(0, np.uint64)], 0
        while at < len(data):
            end = at + BLOCK
            if end < len(data):
                end = data.rfind(b" ", at, end) + 1 or end  # a longer word is cut into blocks
            found.append(self._block(np.frombuffer(data[at:end], np.uint8)))
            at = max(end, at + 1)
        return np.concatenate(found)

    def _block(self, data: np.ndarray) -> np.ndarray:
        inside = np.zeros(data.size + 2, np.int8)
        inside[1:-1] = data != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        running = np.zeros(data.size + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: data.size], out=running[1:])
        return _mix((running[ends] - running[starts]) * self.down[starts])


def seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """The hash of every window of ``words`` under one of ``SEEDS``."""
    mask = SEEDS[seed]
    count = max(words.size - len(mask) + 1, 0)
    total = np.full(count, seed + 1, np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(BASE) + words[place : place + count]
    return _mix(total)


def seeds_for(size: int) -> range:
    """Which of ``SEEDS`` find an item of ``size`` words."""
    return range(0 if size < LEAST_ITEM else len(SEEDS) if size < SHORT_ITEM else LONG_SEEDS)


def probes(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Three places of each hash in a bitmap of ``2 ** bits`` bits."""
    return [((hashes >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64) for shift in (0, 19, 38)]


def item_seeds(items: DataFrame) -> DataFrame:
    """``(item_id, words, seeds)`` of each distinct benchmark text, under its smallest item_id."""

    def start():
        hasher = WordHasher()

        def hashed(ids, texts):
            words = [hasher.hashes(text) for text in texts]
            seeds = [
                [{"seed": int(h), "place": p} for s in seeds_for(w.size) for p, h in enumerate(seed_hashes(w, s).view(np.int64))]
                for w in words
            ]
            return ids, [w.view(np.int64) for w in words], seeds

        return hashed

    columns = "item_id long, words array<long>, seeds array<struct<seed: long, place: int>>"
    rows = map_batches(items.select(F.col("item_id").cast("long"), "text"), start, columns)
    return rows.groupBy("words").agg(F.min("item_id").alias("item_id"), F.first("seeds").alias("seeds"))


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """The bitmap of all ``seeds(seed)``; about 64 bits a seed, within ``MAX_BITS``."""
    bits = min(MAX_BITS, max(12, (64 * seeds.count()).bit_length()))

    def start():
        def places(hashes):
            found = np.unique(np.concatenate(probes(np.array(hashes, np.int64).view(np.uint64), bits)))
            return (found,)

        return places

    bitmap = np.zeros(1 << bits, np.bool_)
    words = map_batches(seeds, start, "place long").groupBy(F.shiftright("place", 6).alias("word"))
    for word, value in words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))"))).collect():
        set_bits = np.unpackbits(np.array([value], "<i8").view(np.uint8), bitorder="little")
        bitmap[word * 64 : word * 64 + 64] = set_bits
    return np.packbits(bitmap, bitorder="little")


def _spots(docs: DataFrame, bitmap: np.ndarray, reach: int, used: range) -> DataFrame:
    """Places of documents whose seeds are in the bitmap, with the words up to ``reach`` around.

    ``used`` names the seeds that any benchmark item has.
    """
    bits = (bitmap.size * 8).bit_length() - 1

    def start():
        hasher = WordHasher()

        def hits(words: np.ndarray) -> Iterator[tuple[int, int]]:
            for seed in used:
                hashes = seed_hashes(words, seed)
                places = np.arange(hashes.size)
                for probe in range(3):  # each probe looks only at what the one before let through
                    at = probes(hashes, bits)[probe]
                    passed = np.flatnonzero(bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                    hashes, places = hashes[passed], places[passed]
                yield from zip(places.tolist(), hashes.view(np.int64).tolist(), strict=True)

        def scan(ids, texts):
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                words, group = hasher.hashes(text), []
                for hit in [*sorted(hits(words)), None]:
                    if group and (hit is None or hit[0] > group[-1][0] + 2 * reach):
                        first = max(group[0][0] - reach, 0)
                        near = words[first : group[-1][0] + 2 * reach].view(np.int64)
                        rows.append((doc_id, first, near, [{"seed": h, "at": p - first} for p, h in group]))
                        group = []
                    group.append(hit)
            return tuple(zip(*rows, strict=True)) if rows else ([],) * 4

        return scan

    columns = "doc_id long, first int, near array<long>, hits array<struct<seed: long, at: int>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, columns)


def matching_stretch(near: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """``(start, length, equal words)`` of the longest similar stretch along one alignment.

    Word ``i`` of the item stands against word ``i + shift`` of the document's passage.
    """
    first, last = max(-shift, 0), min(item.size, near.size - shift)
    equal = near[first + shift : last + shift] == item[first:last]
    balance = np.concatenate([[0.0], np.cumsum(equal - SIMILARITY)]) + np.arange(equal.size + 1) * 1e-9
    lowest = np.minimum.accumulate(balance)
    begins = np.searchsorted(-lowest, -balance, "left")  # the first place that was not above
    best = int(np.argmax(np.arange(balance.size) - begins))
    begin = int(begins[best])
    return first + shift + begin, best - begin, int(equal[begin:best].sum())


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, at_word, n_words, n_equal)``: documents that hold benchmark passages.

    One row per document of ``docs(doc_id, text)`` and distinct text of ``items(item_id, text)``
    that share a stretch of at least ``SHARED_WORDS`` words (or the whole item, if shorter) of
    which ``SIMILARITY`` are equal in place; the stretch with most equal words is reported. Null
    and empty texts and items with fewer than five words share nothing. Case and punctuation are
    ignored, and so are other columns. Repeated rows give one row per doc_id.
    """
    benchmark = item_seeds(items).checkpoint()
    seeds = benchmark.select("item_id", F.inline("seeds"))
    size = F.size("words")
    reach, shortest = benchmark.where(size >= LEAST_ITEM).agg(F.max(size), F.min(size)).first()
    spots = _spots(docs, seed_bitmap(seeds.select("seed")), reach or 1, seeds_for(shortest or 0)).withColumn(
        "spot", F.xxhash64("doc_id", "first", "near")
    ).checkpoint()
    aligned = (
        spots.select("spot", F.inline("hits"))
        .join(seeds, "seed")
        .select("spot", "item_id", (F.col("at") - F.col("place")).alias("shift"))
        .distinct()
    )

    def start():
        def verify(ids, first, near, items, item_words, shifts):
            rows = []
            for doc_id, begin, words, item_id, item, shift in zip(ids, first, near, items, item_words, shifts, strict=True):
                at, length, equal = matching_stretch(np.array(words), np.array(item), shift)
                if length >= min(SHARED_WORDS, SIMILARITY * len(item)):
                    rows.append((doc_id, item_id, begin + at, length, equal))
            return tuple(zip(*rows, strict=True)) if rows else ([],) * 5

        return verify

    compared = aligned.join(spots.drop("hits"), "spot").join(benchmark.drop("seeds"), "item_id")
    found = map_batches(
        compared.select("doc_id", "first", "near", "item_id", "words", "shift"),
        start,
        "doc_id long, item_id long, at_word int, n_words int, n_equal int",
    )
    best = F.max(F.struct("n_equal", "n_words", "at_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.at_word", "best.n_words", "best.n_equal"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, all columns.

    Rows without a doc_id cannot be named in the result and are kept.
    """
    found = benchmark_overlaps(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table, with the passage."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return benchmark_overlaps(docs, items)
