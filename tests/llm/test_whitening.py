"""Whitening against a dense eigendecomposition of the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mediaflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors, components):
    """What ``whiten`` should give, by a dense eigendecomposition; by row and component."""
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in vectors.items()}
    fit = sorted({tuple(v) for v in x.values()})
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    rows = np.array([[value - s // n - s % n / n for value, s in zip(v, sums, strict=True)] for v in fit])
    values, directions = np.linalg.eigh(rows.T @ rows / n)
    order = np.argsort(-values)[:components]
    found = {}
    for i, v in x.items():
        off = np.array([value - s // n - s % n / n for value, s in zip(v, sums, strict=True)])
        deviation = sum((n * value - s) ** 2 for value, s in zip(v, sums, strict=True))
        for number, k in enumerate(order, 1):
            found[i, number] = (n, deviation, off @ directions[:, k] / values[k] ** 0.5, values[k] / values.sum())
    return found


def test_whitened_values_match_a_dense_eigendecomposition(spark):
    r = np.random.default_rng(1)
    base = (r.normal(size=(300, 20)) @ np.diag(np.geomspace(3, 0.05, 20)) @ r.normal(size=(20, 20))).astype(np.float32)
    vectors = [v.tolist() for v in base] + [base[0].tolist()] * 150
    odd = [None, [None] * 20, [float("nan")] + [0.0] * 19, [float("inf")] * 20, [1e30] * 20, [], [1.0, 2.0]]
    rows = whitening.whiten(table(spark, vectors + odd), 6).collect()
    want = plain(dict(enumerate(vectors)), 6)
    assert {(row.vec_id, row.component) for row in rows} == set(want) and len(rows) == len(want)
    signs = {row.component: np.sign(row.whitened * want[0, row.component][2]) for row in rows if row.vec_id == 0}
    for row in rows:
        n, deviation, value, explained = want[row.vec_id, row.component]
        assert (row.n, row.deviation) == (n, deviation)
        assert row.whitened * signs[row.component] == pytest.approx(value, abs=1e-9)
        assert row.explained == pytest.approx(explained, rel=1e-9)
        assert row.identity_error < 1e-9


def test_vectors_in_few_directions_give_few_components(spark):
    r = np.random.default_rng(2)
    steps = r.integers(-50, 50, size=(80, 3))
    vectors = (steps @ r.integers(-3, 4, size=(3, 10)) / 64).tolist()
    rows = whitening.whiten(table(spark, vectors), 16).collect()
    assert {row.component for row in rows} == {1, 2, 3} and len(rows) == 240
    assert rows[0].identity_error < 1e-6
    assert sum({row.component: row.explained for row in rows}.values()) == pytest.approx(1)


def test_tables_without_differences_have_no_components(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [None, []])).collect() == []
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).collect() == []


def test_deviations_beyond_a_long_are_null():
    x = np.array([[1_000_000, 5], [1_000_900, 5]])
    sums = np.array([10**16, 5 * 10**10])
    assert whitening.deviations(x, 10**10, sums) == [0, None]
