"""Benchmark overlap: what the seeds promise, and short items with replaced words."""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
from pyspark.sql import functions as F

from mediaflow.llm import overlap


def test_seeds_hit_every_stretch_that_counts():
    """All patterns of equal and replaced words in the stretches that count for items of 5 to 25 words."""
    for size in range(overlap.LEAST_ITEM, 26):
        masks = [overlap.SEEDS[s][::-1] for s in overlap.seeds_for(size)]
        for length in range(ceil(min(overlap.SHARED_WORDS, overlap.SIMILARITY * size)), size + 1):
            placed = [int(m, 2) << at for m in masks for at in range(length - len(m) + 1)]
            # Fewer replaced words leave more hits, so only the largest number has to be tried.
            for replaced in combinations(range(length), length - ceil(overlap.SIMILARITY * length)):
                gaps = sum(1 << at for at in replaced)
                assert any(not mask & gaps for mask in placed), (size, length, replaced)


def test_short_items_with_replaced_words(spark):
    """Every item of 3 to 15 words, with each fifth of its words replaced in turn, against a plain comparison."""
    items = [(size, " ".join(f"w{size}x{n}" for n in range(size))) for size in range(3, 16)]
    docs, wanted = [], set()
    for size, text in items:
        for replaced in combinations(range(size), size // 5):
            words = ["other" if n in replaced else w for n, w in enumerate(text.split())]
            docs.append((len(docs), " ".join(["before", *words, "after"])))
            if size >= overlap.LEAST_ITEM:
                wanted.add((len(docs) - 1, size))
    docs += [(len(docs), None), (len(docs) + 1, ""), docs[50]]  # null, empty and repeated rows
    found = overlap.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clashing name")),
        spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"),
    )
    rows = found.collect()
    assert {(r.doc_id, r.item_id) for r in rows} == wanted and len(rows) == len(wanted)


def test_matching_stretch_needs_four_in_five_equal_words():
    item = np.arange(10)
    near = np.array([90, 0, 1, 2, 93, 4, 5, 6, 97, 98, 99])
    assert overlap.matching_stretch(near, item, 1) == (1, 7, 6)
