"""Hard negatives against all scores of all anchors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import BoundedScores, mine_hard_negatives, spanning_tree, top_scores

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def plain(rows, every, k=5, n=3):
    """All anchors against all rows, in whole numbers."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for i, vector, label in rows:
        if i % every:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), j, other == label) for j, v, other in rows if j != i]
        scores.sort()
        for positive, j, _ in [s for s in scores if s[2]][:k]:
            fits = [s for s in scores if not s[2] and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:n]
            out += [(i, j, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(fits, 1)]
    return sorted(out)


def near_rows(n=400, dimensions=6):
    """Vectors in tight groups, with copies and coarse values so that scores tie."""
    random = np.random.default_rng(3)
    centres = random.standard_normal((12, dimensions))
    vectors = centres[random.integers(0, 12, n)] + 0.05 * random.standard_normal((n, dimensions))
    vectors[50:120] = vectors[0]
    vectors[200:300] = np.round(vectors[200:300] * 4) / 4
    return [(i, v.astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, random.integers(0, 4, n)))]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_all_scores(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", 6 * 11)
        monkeypatch.setattr(hard_negatives, "ROW_VALUES", 6 * 90)
    rows = near_rows()
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert sorted(map(tuple, mine_hard_negatives(table, "vec_id % 10 = 0").collect())) == plain(rows, 10)


def test_bounds_leave_out_most_vectors():
    """Anchors close to each other need few new scores, and the best are found all the same."""
    random = np.random.default_rng(1)
    centre = random.integers(-50, 50, 16).astype(float)
    anchors, vectors = centre + random.integers(-1, 2, (40, 16)), random.integers(-100, 100, (3000, 16)).astype(float)
    bounded, ids = BoundedScores(anchors, vectors), np.arange(3000)
    for at in bounded.walk():
        found, scores = top_scores(bounded, ids, ids, 5)
        exact = vectors @ anchors[at]
        order = np.lexsort((ids, -exact))[:5]
        assert found.tolist() == order.tolist() and scores.tolist() == exact[order].tolist()
        assert (bounded.low <= exact).all() and (exact <= bounded.high).all()
    assert bounded.rescored < 0.5 * 40 * 3000
    assert sorted(at for at, _, _ in spanning_tree(anchors)) == list(range(40))


def test_odd_rows(spark):
    inf = float("inf")
    rows = [
        (0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.1], 2), (3, None, 1), (4, [1.0, None], 2), (5, [inf, 1.0], 2),
        (6, [0.9, 0.1], None), (None, [0.9, 0.1], 2), (7, [0.9], 2), (8, [1e30, 0.0], 2), (9, [], 2), (100, [0.0, 0.0], 2),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = mine_hard_negatives(table, "vec_id % 10 = 0").collect()
    zero = [(100, 2, 1, 0, 0, 0), (100, 2, 2, 0, 0, 0), (100, 2, 3, 1, 0, 0)]  # a zero vector scores 0 with all
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 256 * 230), *zero]
    assert mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0
