"""Merkle manifest of a table: one root digest, and a proof for every row.

Each source is a tree over its rows, and the roots of the sources are the leaves of one more tree.
A run of three neighbours becomes one node, level by level. Trees are built in aligned blocks of
``3 ** height`` leaves, so any number of tasks can build one source. A block appends its nodes to a
log as they are completed, which is postorder. Where a node lies in its log follows from the sizes
of the subtrees before it, so a proof looks its siblings up by position and nothing else is stored.
Block roots are the leaves of the next tier, until every tree is one block.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mediaflow.llm.batches import grouped_rows

ARITY = 3
HEIGHT = 7  # levels of a block, which then has at most 2187 leaves
PATH = "array<struct<left string, right string>>"
DIGEST = 32  # bytes

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


class Tier(NamedTuple):
    """Nodes ``(tree, rank, leaves, digest, name, claimed)`` and the logs of the blocks over them."""

    nodes: DataFrame
    logs: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for a null."""
    parts = [
        F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
        for v in values
    ]
    return F.sha2(F.concat(*parts), 256)


def levels(leaves: int, height: int) -> int:
    """Levels that reduce a tree's leaves to one node, at most the ``height`` of a block."""
    return next((h for h in range(height) if ARITY**h >= leaves), height)


def append_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes of a block in the order in which they are completed."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        if level < height:
            waiting[level].append(node)
            if len(waiting[level]) == ARITY:
                close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(hashlib.sha256(b"".join(run).hex().encode()).digest(), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def positions(leaves: int, height: int) -> list[list[int]]:
    """Where each node of a block lies in its log, by level and index.

    A node is completed with the last leaf under it. By then all nodes up to its own level that
    cover the leaves so far are in the log, and of the levels above only those that ended earlier.
    """
    found = []
    for level in range(height + 1):
        width = ARITY**level
        end = np.minimum((np.arange(-(-leaves // width)) + 1) * width, leaves)
        below = sum(-(-end // ARITY**t) for t in range(level + 1))
        above = sum((end - 1) // ARITY**t for t in range(level + 1, height + 1))
        found.append((below + above - 1).tolist())
    return found


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` within their ``tree``, from 0, and the tree's number of ``leaves``.

    The rows are sorted in ranges of any size, so a tree may span many tasks; ranks follow from the
    number of rows that each range holds of each tree.
    """
    placed = (
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_at", 33))
        .checkpoint()
    )
    counts = placed.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n")
    starts = counts.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("leaves"))
    return (
        placed.join(starts, ["tree", "_range"])
        .withColumn("rank", F.col("_at") + F.col("_shift"))
        .drop("_at", "_range", "_shift")
    )


def build(nodes: DataFrame, height: int) -> list[Tier]:
    """Build all trees over ``nodes(tree, rank, leaves, digest, name, claimed)``, from the leaves up."""
    tiers = []
    while True:
        tiers.append(Tier(nodes, _logs(nodes, height).checkpoint()))
        logs = tiers[-1].logs
        if logs.where("block > 0").isEmpty():
            return tiers
        nodes = logs.select(
            "tree", F.col("block").alias("rank"), F.col("blocks").alias("leaves"), F.col("root").alias("digest"),
            F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("claimed"),
        )


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "rank")


def _block(height: int) -> Column:
    return F.floor(F.col("rank") / ARITY**height).cast("long").alias("block")


def _logs(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, block, blocks, root, log)`` of every block."""

    def run(batches):
        for (tree, block), rows in grouped_rows(batches, 2):
            leaves = [bytes.fromhex(digest) for _, _, digest in rows]
            total = rows[0][1]
            log = append_log(leaves, levels(total, height))
            yield pa.RecordBatch.from_pydict({
                "tree": [tree], "block": [block], "blocks": [-(-total // ARITY**height)],
                "root": [log[-1].hex()], "log": [b"".join(log)],
            })

    dealt = _dealt(nodes.select("tree", _block(height), "rank", "leaves", "digest"))
    return dealt.mapInArrow(run, "tree string, block long, blocks long, root string, log binary")


def paths(tiers: list[Tier], above: DataFrame, height: int) -> DataFrame:
    """``(tree, rank, digest, name, claimed, path)`` of every leaf: the siblings on its way up.

    ``path`` has one entry for each level, the digests on the left and on the right of the node.
    ``above(tree, rank, path)`` continues the path over the root of each tree, with rank 0.
    """
    for tier in reversed(tiers):
        above = _tier_paths(tier, above.select("tree", F.col("rank").alias("block"), "path"), height)
    return above


def _tier_paths(tier: Tier, above: DataFrame, height: int) -> DataFrame:
    """Each block's log and the path over its root are sorted before its leaves, which need both."""
    nodes = tier.nodes.select("tree", _block(height), "rank", "leaves", "digest", "name", "claimed")
    heads = tier.logs.join(above, ["tree", "block"]).select(
        "tree", "block", F.lit(-1).cast("long").alias("rank"), "log", "path"
    )

    def run(batches):
        for (tree, _), (head, *rows) in grouped_rows(batches, 2):
            (_, log, path, *_), (ranks, _, _, totals, digests, names, claims) = head, zip(*rows, strict=True)
            at = positions(len(rows), levels(totals[0], height))
            columns = [[tree] * len(rows), ranks, digests, names, claims, [siblings(log, at, i) + path for i in range(len(rows))]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names_)

    schema = f"tree string, rank long, digest string, name string, claimed string, path {PATH}"
    fields = to_arrow_schema(StructType.fromDDL(schema))
    types, names_ = fields.types, fields.names
    return _dealt(heads.unionByName(nodes, allowMissingColumns=True)).mapInArrow(run, schema)


def siblings(log: bytes, at: list[list[int]], index: int) -> list[dict[str, str]]:
    """The neighbours of a leaf and of each node over it, read from the log of its block."""
    found = []
    for level in at[:-1]:
        first = index - index % ARITY
        run = [log[DIGEST * p : DIGEST * (p + 1)].hex() for p in level[first : first + ARITY]]
        found.append({"left": "".join(run[: index - first]), "right": "".join(run[index - first + 1 :])})
        index //= ARITY
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def prove_rows(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``(doc_id, leaf, claimed, subroot, root, path)`` for ``rows(doc_id, source, leaf, claimed)``.

    ``claimed`` is carried along, for example the digest of a received copy of the row. Rows of a
    source ascend by doc_id, a null first, and by leaf where a doc_id repeats. Rows without a source
    form the first tree, and sources ascend bytewise. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit(""))  # keeps the order, null first
    leaves = rows.select(
        tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.col("doc_id").cast("string").alias("name"), "claimed"
    )
    sources = build(ranked(leaves, ["doc_id", "digest"]).drop("doc_id"), height)
    subroots = sources[-1].logs.select(
        F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("name"),
        F.lit(None).cast("string").alias("claimed"),
    )
    top = build(ranked(subroots, ["name"]), height)
    root = next((row.root for row in top[-1].logs.select("root").collect()), None)  # one row at most
    start = F.lit(0).cast("long").alias("rank")
    up = paths(top, top[-1].logs.select("tree", start, F.array().cast(PATH).alias("path")), height)
    over = up.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path").checkpoint()
    return (
        paths(sources, over.select("tree", start, "path"), height)
        .join(over.drop("path"), "tree")
        .select(
            F.col("name").cast(rows.schema["doc_id"].dataType).alias("doc_id"),
            F.col("digest").alias("leaf"), "claimed", "subroot", F.lit(root).alias("root"), "path",
        )
    )


def proofs(rows: DataFrame, received: str = "received", height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and check a received copy of every row against it.

    ``rows`` has the columns of ``COLUMNS`` and, in ``received``, the text as it arrived. The result
    has ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: ``proof_sha256`` is the
    digest of all siblings on the way up, ``folded_root`` the root that follows from the received
    copy, and ``verified`` whether that is the root of the manifest. Nulls count as values of their
    own, repeated rows each have their own leaf, and other columns are ignored.
    """
    others = [F.col(name) for name in COLUMNS[:-1]]
    digests = rows.select(
        "doc_id", "source", row_digest(*others, F.col("text")).alias("leaf"), row_digest(*others, F.col(received)).alias("claimed")
    )
    siblings_up = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    return (
        prove_rows(digests, height)
        .withColumns({"proof_sha256": F.sha2(siblings_up, 256), "folded_root": folded(F.col("claimed"), F.col("path"))})
        .select(
            "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
