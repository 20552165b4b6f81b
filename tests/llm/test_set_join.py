"""The exact Jaccard join against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mediaflow.llm import set_join

LONG = "lorem ipsum dolor sit amet " * 20_000


def plain_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def plain_groups(texts):
    sets, group = [plain_set(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def groups(spark, texts):
    rows = [(i, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long").repartition(4)
    return sorted(tuple(row) for row in set_join.similar_documents(docs).collect())


@pytest.mark.parametrize("ranges", ["cheapest", "plain", "deleted"])
def test_similar_sets_share_a_key(ranges):
    r, tops = np.random.default_rng(4), set_join.band_tops(85)
    plan = {}
    for band in range(1, 16):
        needed = int(set_join.most_different(2 * int(tops[band]))) + 1
        plan[band] = {
            "cheapest": set_join.allocate(int(tops[band]), 10_000),
            "plain": set_join.Ranges(needed, needed // 8, 0),
            "deleted": set_join.Ranges(needed % 2, 0, needed // 2),
        }[ranges]
    for _ in range(3000):
        size = int(r.integers(6, 400))
        union = r.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        most = size * 15 // 100
        apart, cut = r.permutation(size)[:most], int(r.integers(0, most + 1))
        a, b = (np.unique(np.delete(union, side)) for side in (apart[:cut], apart[cut:]))
        if a.size == b.size == size:
            continue
        assert np.intersect1d(set_join.set_keys(a, plan), set_join.set_keys(b, plan)).size


def test_sketches_never_exceed_the_difference():
    r = np.random.default_rng(5)
    for size in (1, 20, 33, 500):
        union = np.unique(r.integers(0, 1 << 63, size, dtype=np.uint64))
        part = union[: max(size * 3 // 4, 1)]
        x, y = (np.frombuffer(set_join.sketch(s), np.uint8) for s in (union, part))
        width = min(x.size, y.size)
        apart = np.bitwise_count(set_join.folded(x, width) ^ set_join.folded(y, width)).sum()
        assert apart <= union.size - part.size


def test_groups_match_all_pairs(spark):
    r = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage = r.choices(words, k=40)
    texts = []
    for size in (1, 3, 4, 5, 9, 10, 11, 12, 15, 25, 40, 80, 150, 300):
        for _ in range(3):
            base = r.choices(words, k=size) + (passage if size % 2 == 0 else [])
            texts.append(" ".join(base))
            for _ in range(4):
                copy = list(base)
                for _ in range(r.randint(0, 1 + size // 25)):
                    spot = r.randrange(len(copy))
                    copy[spot : spot + r.randint(0, 1)] = r.choices(words, k=r.randint(0, 2))
                texts.append(" ".join(copy))
    texts += [texts[0].upper(), "\t" + texts[9].replace(" ", " \n"), "", None, " \n", None, LONG, LONG + "end", "x y z"]
    r.shuffle(texts)
    assert groups(spark, texts) == plain_groups(texts)


def test_large_groups_of_edited_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 40)
    r = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    base = r.choices(words, k=60)
    texts = []
    for _ in range(250):
        copy = list(base)
        for _ in range(r.randint(1, 5)):
            copy[r.randrange(60)] = r.choice(words)
        texts.append(" ".join(copy))
    assert groups(spark, texts) == plain_groups(texts)


def test_empty_tables_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert set_join.similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, None), (7, ""), (None, "one two"), (4, "other text")]
    found = set_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None), (7, 0, 7), (None, 1, None), (4, 1, 4)], key=str
    )
