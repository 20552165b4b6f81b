"""Exact Jaccard join of documents by their word shingles.

Two sets that are similar enough differ in few shingles. All hashes are cut into ranges, more ranges
than there can be differences, so at least one range holds the same shingles in both sets, or the
same but for one. How many ranges a size band has, and which of them are also looked up with one
shingle left out, is chosen by cost from the number of documents in the band. Equal keys only
propose pairs; a parity sketch rules most false ones out, and the full sets decide.

Only groups are asked for, so not all pairs of thousands of near copies are verified: first a forest of
the closest pairs of each key, and then only pairs of sets that this left in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import grouped_rows, map_batches, slices
from mediaflow.llm.components import connected_components
from mediaflow.sources.tables import table_path

WORDS = 4
SIMILAR = 85  # percent of the union that both sets must hold
BAND = 1.5  # largest size of a band over that of the band below
SPARE = 8  # one more range for so many, so that each set can leave its lightest ranges out
COMMON = 0.05  # chance that a shingle next to shared ones is shared with an unrelated text too
BLOCK = 1024  # sets of one key that are compared in one task at once

ODD = np.uint64(0x9E3779B97F4A7C15)


class Ranges(NamedTuple):
    """How the sets of a band are cut: ranges compared as they are, of which each set leaves
    ``spare`` out, and ranges compared with one shingle left out as well."""

    exact: int
    spare: int
    deleted: int


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of a text.

    Words are split at ASCII white space, A-Z lower-cased. Fewer words than a shingle needs make one
    shingle; no words make none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    found = np.full(count, width, np.uint64)
    for at in range(width):
        found = mixed(found + hashes[at : at + count])
    return np.unique(found)


def most_different(sizes, similar: int = SIMILAR):
    """Shingles in which two similar sets can differ, from the sum of their sizes."""
    return sizes * (100 - similar) // (100 + similar)


@lru_cache
def band_tops(similar: int) -> np.ndarray:
    """Largest size of each band. Sets of the first are similar only if equal."""
    tops = [next(size for size in range(1, 1000) if most_different(2 * size + 2, similar))]
    while tops[-1] < 1 << 40:
        tops.append(int(tops[-1] * BAND))
    return np.array(tops)


def allocate(top: int, sets: int, similar: int = SIMILAR) -> Ranges:
    """The cheapest ranges for sets of up to ``top`` shingles: keys to write, and chance matches.

    A range compared as it is uses up one difference, one with deletions two. Any choice whose ranges
    use up more than the sets can differ in finds every pair.
    """
    needed = int(most_different(2 * top, similar)) + 1
    best, cheapest = None, float("inf")
    for deleted in range(needed // 2 + 2):
        exact = max(needed - 2 * deleted, 0)
        spare = exact // SPARE
        held = 0.8 * top / (exact + spare + deleted)
        chance = exact * COMMON**held + deleted * held * COMMON ** max(held - 1, 0)
        cost = exact + deleted * (1 + held) + sets * chance
        if cost < cheapest:
            best, cheapest = Ranges(exact, spare, deleted), cost
    return best


@lru_cache(maxsize=128)
def _edges(band: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """First hash of each range but the first, and a label of each range."""
    starts = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return starts, mixed(np.arange(ranges, dtype=np.uint64) + np.uint64(band << 40))


def band_keys(hashes: np.ndarray, band: int, ranges: Ranges) -> np.ndarray:
    """Keys of one set in one band: similar sets have a key in common.

    The ranges with the fewest shingles are left out, ``spare`` of them. Similar sets agree in more
    than ``spare`` ranges and order them alike, so one of those is kept by both.
    """
    starts, labels = _edges(band, ranges.exact + ranges.spare + ranges.deleted)
    cuts = np.concatenate([[0], np.searchsorted(hashes, starts), [hashes.size]])
    values = mixed(hashes)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    sums = running[cuts[1:]] - running[cuts[:-1]]
    keys, held = mixed(sums + labels), np.diff(cuts)
    plain = ranges.exact + ranges.spare
    kept = keys[:plain][np.lexsort((keys[:plain], held[:plain]))[ranges.spare :]]
    if not ranges.deleted:
        return kept
    owner = np.repeat(np.arange(plain, held.size), held[plain:])
    left = sums[owner] - values[cuts[plain] :]
    return np.concatenate([kept, keys[plain:], mixed(left + labels[owner])])


def set_keys(hashes: np.ndarray, plan: dict[int, Ranges], similar: int = SIMILAR) -> np.ndarray:
    """All keys of a set: those of its band, and of the band above if a similar set can be there."""
    tops, size = band_tops(similar), hashes.size
    band = int(np.searchsorted(tops, size))
    bands = [band] if similar * (int(tops[band]) + 1) > 100 * size else [band, band + 1]
    return np.concatenate([np.empty(0, np.uint64), *(band_keys(hashes, b, plan[b]) for b in bands if b in plan)])


def sketch(hashes: np.ndarray) -> bytes:
    """Parity of the number of shingles that fall on each bit. Sets differ in no fewer shingles."""
    bits = 1 << max(6, (2 * hashes.size - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The sketch with fewer bits, of ``size`` bytes."""
    while parity.size > size:
        half = parity.size // 2
        parity = parity[:half] ^ parity[half:]
    return parity


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def digests(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, size, node, id)`` of every document: a digest of its set, and half of it as a number.

    Both are null for a set without shingles.
    """

    def start():
        def found(doc_ids, texts):
            sets = [shingles(text, words) for text in texts]
            nodes = [xxhash.xxh3_128_digest(s.tobytes()) if s.size else None for s in sets]
            return doc_ids, [s.size for s in sets], nodes, [node and _id(node) for node in nodes]

        return found

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, size long, node binary, id long"
    )


def choose_ranges(sets: DataFrame, similar: int) -> dict[int, Ranges]:
    """The ranges of each band that ``sets(size, node)`` needs; a few rows reach the driver."""
    tops = band_tops(similar)
    band = F.size(F.filter(F.lit(tops.tolist()), lambda top: top < F.col("size")))
    counts = {row.band: row["count"] for row in sets.where("size > 0").groupBy(band.alias("band")).count().collect()}
    bands = {b for band in counts for b in (band, band + 1) if b}
    return {b: allocate(int(tops[b]), counts.get(b, 0) + counts.get(b - 1, 0), similar) for b in bands}


def shared_keys(docs: DataFrame, plan: dict[int, Ranges], words: int, similar: int) -> DataFrame:
    """``(key, id, previous, crowded)``: the sets of every key that two sets or more have.

    ``id`` is the first half of a set's digest, ``previous`` that of the row before with the same key,
    and ``crowded`` keys have more than two sets. A task writes the keys of equal sets once, so copies
    make no key hot. Sorted keys are read as a stream that holds four rows of the batch before.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches):
            found, owners = [], []
            for text in batch.column("text").to_pylist():
                hashes = shingles(text, words)
                node = xxhash.xxh3_128_digest(hashes.tobytes())
                if hashes.size and node not in seen:
                    seen.add(node)
                    found.append(set_keys(hashes, plan, similar))
                    owners.append(np.full(found[-1].size, _id(node)))
            if found:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), pa.array(np.concatenate(owners))], ["key", "id"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([c.to_numpy() for c in batch.columns])
                rows = np.concatenate([_other_keys(rows[:, :1]) if last is None else last, rows], axis=1)
                rows = rows[:, np.append(True, (np.diff(rows) != 0).any(0))]
                yield _in_company(rows)
                last = rows[:, -4:]
        if last is not None:
            yield _in_company(np.concatenate([last, _other_keys(last[:, -1:])], axis=1))

    dealt = docs.select("text").mapInArrow(keys, "key long, id long").repartition("key").sortWithinPartitions("key", "id")
    return dealt.mapInArrow(neighbours, "key long, id long, previous long, crowded boolean")


def _id(node: bytes) -> int:
    return int.from_bytes(node[:8], "little", signed=True)


def _other_keys(row: np.ndarray) -> np.ndarray:
    """Two rows of another key, to stand before the first row or after the last."""
    return np.concatenate([row ^ np.array([[1], [0]]), row ^ np.array([[1], [1]])], axis=1)


def _in_company(rows: np.ndarray) -> pa.RecordBatch:
    """The rows but the first and last two that share their key with a row beside them."""
    keys, ids = rows
    same = keys[1:] == keys[:-1]
    before, after = same[1:-2], same[2:-1]
    crowded = (before & after) | (before & same[:-3]) | (after & same[3:])
    kept = before | after
    columns = [
        pa.array(keys[2:-2][kept]), pa.array(ids[2:-2][kept]), pa.array(ids[1:-3][kept], mask=~before[kept]),
        pa.array(crowded[kept]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "id", "previous", "crowded"])


def full_sets(docs: DataFrame, sets: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, node, size, sketch, hashes)`` of the sets whose ``id`` is in ``ids``.

    ``docs`` are read again, one document for each set, so sets without a partner are never kept.
    """
    chosen = sets.join(ids, "id", "left_semi").groupBy("node").agg(F.min("doc_id").alias("_doc_id")).select("_doc_id").distinct()

    def start():
        def found(texts):
            all_sets = [shingles(text, words) for text in texts]
            nodes = [xxhash.xxh3_128_digest(s.tobytes()) for s in all_sets]
            return (
                [_id(node) for node in nodes], nodes, [s.size for s in all_sets], [sketch(s) for s in all_sets],
                [s.tobytes() for s in all_sets],
            )

        return found

    texts = docs.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")), "left_semi").select("text")
    schema = "id long, node binary, size long, sketch binary, hashes binary"
    return map_batches(texts, start, schema).where("size > 0").dropDuplicates(["node"])


def _pairs_of(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs(a, b)`` with the columns of both sets, as ``a_size``, ``b_size`` and so on."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def similar_pairs(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The links ``(a, b)`` between digests of those ``pairs(a, b)`` whose full sets are similar."""

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(a, b, strict=True):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            at = np.searchsorted(x, y)
            both = int((x[np.minimum(at, x.size - 1)] == y).sum())
            found.append(100 * both >= similar * (x.size + y.size - both))
        return pa.array(found, pa.bool_())

    return _pairs_of(pairs, sets, ["node", "hashes"]).where(alike("a_hashes", "b_hashes")).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b")
    )


def within_sketches(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Those of the ``pairs(a, b)`` whose sketches allow them to be similar."""

    @F.arrow_udf("long")
    def apart(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(a, b, strict=True):
            x, y = np.frombuffer(one.as_buffer(), np.uint8), np.frombuffer(other.as_buffer(), np.uint8)
            size = min(x.size, y.size)
            found.append(int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum()))
        return pa.array(found, pa.int64())

    measured = _pairs_of(pairs, sets, ["size", "sketch"]).withColumn("apart", apart("a_sketch", "b_sketch"))
    most = F.floor((F.col("a_size") + F.col("b_size")) * (100 - similar) / (100 + similar))
    return measured.where(F.col("apart") <= most).select("a", "b")


def compared(crowded: DataFrame, sets: DataFrame, similar: int, groups: DataFrame | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of sets with one key whose sketches allow them to be similar.

    At first each key only gives a forest of its closest pairs: where all pairs would connect sets, so
    does the forest. With the ``groups(id, component)`` that it has led to, all pairs of different
    groups are given. The sets of a key with over ``BLOCK`` sets are dealt into blocks, and each pair
    of blocks is a task's work of its own.
    """
    named = sets.select("id", "size", "sketch")
    named = named.withColumn("component", F.lit(None).cast("binary")) if groups is None else named.join(groups, "id")
    dealt = (
        crowded.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .join(named, "id")
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "component", "size", "sketch")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )
    every_pair = groups is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in grouped_rows(batches, 3):
            found = pairs_between_groups(rows, low != high, similar) if every_pair else closest_pairs(rows, similar)
            if found[0].size:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["a", "b"])

    return _ordered(dealt.mapInArrow(run, "a long, b long"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _parities(sketches: list[bytes]) -> np.ndarray:
    width = min(map(len, sketches))
    return np.stack([folded(np.frombuffer(s, np.uint8), width) for s in sketches]).view(np.uint64)


def closest_pairs(rows: list[tuple], similar: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of least distances over ``(block, id, component, size, sketch)``, without pairs too far apart."""
    _, ids, _, sizes, sketches = zip(*rows, strict=True)
    ids, sizes, parities = np.array(ids), np.array(sizes), _parities(sketches)
    far = np.iinfo(np.int64).max
    distance, nearest = np.full(len(rows), far), np.zeros(len(rows), np.int64)
    waiting, at, found = np.ones(len(rows), bool), 0, []
    for _ in range(len(rows) - 1):
        waiting[at] = False
        apart = np.bitwise_count(parities ^ parities[at]).sum(1, dtype=np.int64)
        closer = (apart < distance) & (apart <= most_different(sizes + sizes[at], similar))
        distance[closer], nearest[closer] = apart[closer], at
        at = int(np.argmin(np.where(waiting, distance, far)))
        if not waiting[at]:
            at = int(np.argmax(waiting))
        elif distance[at] < far:
            found.append((nearest[at], at))
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return ids[a], ids[b]


def pairs_between_groups(rows: list[tuple], apart: bool, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``(block, id, component, size, sketch)`` to verify; ``apart``: of two blocks only."""
    blocks, ids, groups, sizes, sketches = zip(*rows, strict=True)
    numbers: dict[bytes, int] = {}
    groups = [numbers.setdefault(group, len(numbers)) for group in groups]
    found = [(np.empty(0, np.int64),) * 2]
    if len(numbers) > 1:
        blocks, ids, groups, sizes = map(np.array, (blocks, ids, groups, sizes))
        parities = _parities(sketches)
        for i in range(len(rows) - 1):
            rest = slice(i + 1, None)
            near = np.bitwise_count(parities[i] ^ parities[rest]).sum(1) <= most_different(sizes[i] + sizes[rest], similar)
            near &= groups[rest] != groups[i]
            if apart:
                near &= blocks[rest] != blocks[i]
            others = ids[rest][near]
            found.append((np.full(others.size, ids[i]), others))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def set_groups(docs: DataFrame, sets: DataFrame, words: int, similar: int) -> DataFrame:
    """``(node, component)`` of every set that is similar to another one."""
    shared = shared_keys(docs, choose_ranges(sets, similar), words, similar).checkpoint()
    full = full_sets(docs, sets, shared.select("id").distinct(), words).checkpoint()
    crowded = shared.where("crowded").select("key", "id")
    counts = crowded.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1).cast("long"))
    crowded = crowded.join(counts, "key", "left").select("key", "id", blocks.alias("blocks"))
    crowded = crowded.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    alone = shared.where("not crowded and previous is not null").select(F.col("previous").alias("a"), F.col("id").alias("b"))
    alone = within_sketches(_ordered(alone), full, similar)
    pairs = alone.unionByName(compared(crowded, full, similar)).distinct().checkpoint()
    first = connected_components(similar_pairs(pairs, full, similar)).withColumnRenamed("node", "_node")
    groups = full.select("id", "node").join(first, F.col("node") == F.col("_node"), "left").select(
        "id", "node", F.coalesce("component", "node").alias("component")
    ).checkpoint()
    rest = compared(crowded, full, similar, groups.select("id", "component")).join(pairs, ["a", "b"], "left_anti")
    late = similar_pairs(rest, full, similar)
    for side in "ab":
        late = late.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"to_{side}")), side)
    joined = connected_components(late.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("root"))
    return groups.join(joined, "component", "left").select("node", F.coalesce("root", "component").alias("component"))


def similar_documents(docs: DataFrame, words: int = WORDS, similar: int = SIMILAR) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row per row of ``docs(doc_id, text)``.

    Documents link when their sets have at least ``similar`` percent of their union in common.
    ``component_id`` is the smallest doc_id reachable over links, the document's own included. Texts
    that are null or without words have no shingles and link with nothing; repeated texts link with
    each other. A null doc_id only becomes a component_id if no document of the group has one. Other
    columns are ignored.
    """
    sets = digests(docs, words).checkpoint()
    named = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    members = set_groups(docs, sets, words, similar).withColumnRenamed("node", "_node")
    grouped = named.join(members, F.col("node") == F.col("_node"), "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("node", "component_id")
    return sets.join(found, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document of the ``documents`` table by shared word shingles."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
