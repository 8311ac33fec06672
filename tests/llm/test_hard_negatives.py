"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from payledger.llm import hard_negatives
from payledger.llm.ball_tree import BallTree
from payledger.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, data string, score string"


def by_hand(rows, every, positives=5, negatives=10):
    sound = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or not vector or any(x is None or not math.isfinite(x) or abs(x) > 4000 for x in vector):
            continue
        sound[i] = min(sound.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in sound.items()}
    found = set()
    for a, (label, anchor) in whole.items():
        if a % every:
            continue
        scores = sorted(
            (-sum(map(lambda x, y: x * y, anchor, v)), i, other) for i, (other, v) in whole.items() if i != a and len(v) == len(anchor))
        for top, p, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and 30 * -top <= 100 * -s[0] <= 90 * -top][:negatives]
            found.update((a, p, rank, n, -top, -score) for rank, (score, n, _) in enumerate(fit, 1))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    near = [(centres[i % 12] + rng.normal(scale=0.2, size=6)).round(2).tolist() for i in range(700)]
    rows = [(i, int(rng.integers(4)), v) for i, v in enumerate(near)]
    rows += [(1000 + i, i % 3, near[0]) for i in range(60)]
    rows += [(2000, 1, [1.0, 2.0]), (2001, 1, [1.0, 1.5]), (2002, 2, [0.5, 1.0]), (2003, 2, [-1.0, 1.0])]
    rows += [(3000, None, near[1]), (3010, 1, None), (3020, 1, []), (3030, 1, [None] * 6), (3040, 1, [math.nan] * 6), (3050, 1, [math.inf] * 6),
             (None, 1, near[2]), (3060, 0, [1e200] * 6), (3070, 2, [0.0] * 6), (20, 3, near[5]), (20, 3, near[5])]
    return [(*r, "clash", None, "clash") for r in rows]


@pytest.mark.parametrize("leaf, block", [(2048, 8192), (40, 16)])
def test_hard_negatives_match_brute_force(spark, rows, monkeypatch, leaf, block):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "PORTION", 3 * block)
    found = list(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()))
    assert len(found) == len(set(found)) > 1000
    assert set(found) == by_hand(rows, 10)


def test_no_vectors(spark, rows):
    none = spark.createDataFrame(rows, SCHEMA).where("false")
    assert mine_hard_negatives(none, F.col("id") % 10 == 0).count() == 0


def test_tree_rules_out_leaves_but_no_match():
    rng = np.random.default_rng(9)
    vectors = np.floor(256 * (rng.normal(size=(30, 1, 8)) + rng.normal(scale=0.05, size=(30, 80, 8)))).reshape(-1, 8)
    tree = BallTree(vectors[::3], 40)
    leaves = tree.place(vectors, widen=True)
    queries = vectors[::50]
    scores = queries @ vectors.T
    high = 0.9 * scores.max(axis=1)
    pairs = set(zip(*map(np.ndarray.tolist, tree.search(queries, 0.8 * high, high)), strict=True))
    needed = {(int(q), int(leaves[v])) for q, v in np.argwhere((scores >= 0.8 * high[:, None]) & (scores <= high[:, None]))}
    assert needed <= pairs
    assert len(pairs) < 0.7 * len(queries) * tree.leaves
