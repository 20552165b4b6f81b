"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour it knows, so a component collapses to a star in about log(size) rounds. The minima
    are combined before the shuffle and joined back, so a hub with a third of all links is split
    like any skewed join. Every round is checkpointed: a lost executor costs one round at most.
    Null ends and self-links are ignored; an empty table gives an empty result.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _smaller_star(_larger_star(edges)).distinct().checkpoint()
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _larger_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it (or to itself)."""
    both = edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")).unionByName(
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("other"))
    least = least.select(F.col("node").alias("lo"), F.least("node", "other").alias("root"))
    return edges.join(least, "lo").select("hi", F.col("root").alias("lo"))


def _smaller_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("root"))
    return moved.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).unionByName(
        least.select("hi", F.col("root").alias("lo"))
    )


def _digest(edges: DataFrame) -> tuple:
    """Count and combined hash of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
