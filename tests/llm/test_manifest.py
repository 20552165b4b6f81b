"""The Merkle manifest against a plain tree built in memory. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from mediaflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and the siblings of each, level by level."""
    groups, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for k, members in enumerate(groups):
            for leaf in members:
                paths[leaf].append((runs[k // 3][: k % 3], runs[k // 3][k % 3 + 1 :]))
        groups = [sum(groups[i : i + 3], []) for i in range(0, len(groups), 3)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0], row_digest(*row[:5]), row_digest(*row[:4], row[5])))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for name in names:
        trees[name].sort(key=lambda leaf: (leaf[0], leaf[1] or 0, leaf[2]))
        built[name] = climb([leaf[2] for leaf in trees[name]])
    root, top = climb([built[name][0] for name in names])
    found = []
    for name, upper in zip(names, top, strict=True):
        subroot, paths = built[name]
        for (_, doc_id, leaf, node), path in zip(trees[name], paths, strict=True):
            for left, right in path + upper:
                node = digest(*left, node, *right)
            proof = digest(*(d for left, right in path + upper for d in left + right))
            found.append((doc_id, leaf, subroot, root, proof, node, node == root))
    return found


def ordered(rows):
    return sorted((tuple(row) for row in rows), key=str)


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_match_a_plain_tree(spark, height):
    rows = [
        (i, ["b", "a", None, "é", "", "one"][0 if i % 2 else i % 5], "en", i, f"line {i}\nnext", f"line {i}{' ' if i % 7 else chr(10)}next", "x")
        for i in range(101)
    ]
    rows += [(None, "a", None, None, None, None, None), (None, "a", None, None, "", None, None), (None, None, None, None, "z" * 99_999, None, None)]
    rows += [(5, "b", "en", 5, "again", "again", None)] * 3 + [(7, "only", None, 1, "é", "é", None)]
    got = manifest.proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), height=height)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert ordered(got.collect()) == ordered(expected(rows))


def test_a_single_row_is_its_own_root(spark):
    rows = [(1, "a", "en", 1, "x", "x", None)]
    [row] = manifest.proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == digest()


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("height", [0, 1, 2, 4])
def test_positions_follow_the_order_of_completion(height):
    for leaves in range(1, 3**height + 1):
        nodes = [bytes([i]) * 32 for i in range(leaves)]
        log = manifest.append_log(nodes, height)
        level, at = nodes, manifest.positions(leaves, height)
        for places in at:
            assert [log[p] for p in places] == level
            runs = [level[i : i + 3] for i in range(0, len(level), 3)]
            level = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
        assert sorted(p for places in at for p in places) == list(range(len(log)))
