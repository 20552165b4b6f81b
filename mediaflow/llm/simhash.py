"""Near-duplicate groups from SimHash fingerprints and covering bit masks.

Two 64-bit fingerprints are linked when they differ in at most ``radius`` bits. The masks come
from a covering construction: bit ``i`` gets a non-zero vector of ``radius + 1`` bits, and table
``v`` keeps the bits whose vector has an odd overlap with ``v``. Any ``radius`` vectors leave some
``v`` without odd overlap, so every linked pair agrees on all kept bits of at least one table:
no pair within the radius is missed, however the bits are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches
from mediaflow.llm.components import connected_components
from mediaflow.sources.tables import table_path

BITS = 64
HASH_SEED = 42
VOTE_BLOCK = 1 << 16  # hashes whose bits are unpacked at once


def covering_masks(radius: int) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks of about half the bits each; see the module text."""
    tables = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if (i % tables + 1 & v).bit_count() % 2) for v in range(1, tables + 1)
    ]


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of the shingle hashes.

    Words are split at ASCII white space, A-Z lower-cased; fewer words than a shingle needs are
    hashed as they are, and a text without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[:-words].tolist()]
    stops = (ends[words - 1 :] - 1).tolist()
    digest, total, votes = xxhash.xxh64_intdigest, len(starts), np.zeros(BITS, np.int64)
    for at in range(0, total, VOTE_BLOCK):
        spans = zip(starts[at : at + VOTE_BLOCK], stops[at : at + VOTE_BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, print)`` for every document, the fingerprint as a signed long."""

    def start():
        return lambda ids, texts: (ids, np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, print long")


def forest(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join what pairs within ``radius`` join: each member with its group's first.

    Members leave the search as soon as they are reached, so a dense group costs little more than
    one pass, and the number of links stays below the number of fingerprints.
    """
    members, roots, rest = [], [], np.unique(prints)
    while rest.size > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and rest.size:
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                members.extend(found.tolist())
                roots.extend([int(root)] * found.size)
    return members, roots


def links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``prints(print)``.

    Each fingerprint goes into one bucket per mask. Buckets are sorted by Spark, which can spill,
    and read as a stream; only one bucket's distinct fingerprints (8 bytes each) are in memory.
    """
    buckets = F.array(
        *[
            F.struct(F.lit(t).alias("mask"), F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))).alias("key"))
            for t, m in enumerate(covering_masks(radius))
        ]
    )
    dealt = prints.select("print", F.inline(buckets)).repartition("mask", "key").sortWithinPartitions("mask", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = (np.empty(0, np.int64),) * 3
        for batch in batches:
            table = [np.concatenate([a, c.to_numpy(zero_copy_only=False)]) for a, c in zip(left, batch.columns, strict=True)]
            new = np.flatnonzero((np.diff(table[1]) != 0) | (np.diff(table[2]) != 0)) + 1
            last = new[-1] if new.size else 0  # the last bucket may go on in the next batch
            yield from _joined(table[0][:last].view(np.uint64), np.concatenate([[0], new]), radius)
            left = tuple(c[last:] for c in table)
        yield from _joined(left[0].view(np.uint64), np.array([0, left[0].size]), radius)

    return dealt.select("print", F.col("mask").cast("long"), "key").mapInArrow(run, "a long, b long")


def _joined(prints: np.ndarray, bounds: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """The links of all buckets with two members or more; bucket i is bounds[i] to bounds[i + 1]."""
    members, roots = [], []
    for i in np.flatnonzero(np.diff(bounds) > 1):
        found = forest(prints[bounds[i] : bounds[i + 1]], radius)
        members += found[0]
        roots += found[1]
    if members:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (members, roots)], ["a", "b"]
        )


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included.
    Null and empty texts share fingerprint zero and are linked like any others; a null doc_id
    never becomes a component_id unless no document of the group has one. Other columns are
    ignored. Equal fingerprints are merged before any pair is looked for, so copies cost nothing.
    """
    return _grouped(docs, words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``(doc_id, print, component, component_id)``; ``component`` is a fingerprint of the group."""
    prints = fingerprints(docs, words).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(links(groups.select("print"), radius))
    named = groups.join(members.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "component").select("print", "component", "component_id")
    return prints.join(found, "print").select("doc_id", "print", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, all columns.

    Rows that repeat a doc_id are told apart by their fingerprints, so each group keeps its own row.
    Rows without a doc_id cannot be told apart by name and are all kept.
    """

    @F.arrow_udf("long")
    def printed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    groups = _grouped(docs, words, radius).checkpoint()  # read several times below
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("component", "doc_id").agg(
        F.min("print").alias("_print")
    )
    repeated = groups.groupBy("doc_id").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a <> b").select("doc_id")
    single = docs.join(first.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    several = docs.join(repeated, "doc_id", "left_semi").withColumn("_print", printed("text"))
    chosen = several.join(first, ["doc_id", "_print"], "left_semi").dropDuplicates(["doc_id", "_print"])
    return single.unionByName(chosen.select(docs.columns)).unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
