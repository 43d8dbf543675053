"""Nearest neighbours against exact scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.neighbours import Codes, encode, index_vectors, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, code string, id int"


def clustered(n, dimensions, seed=5):
    """Unit vectors around a few centres, some of them copies."""
    random = np.random.default_rng(seed)
    vectors = random.standard_normal((8, dimensions))[random.integers(0, 8, n)] + random.standard_normal((n, dimensions))
    vectors[n // 2 : n // 2 + n // 10] = vectors[0]
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)


def expected(vectors, queries, k):
    out = []
    for q in queries:
        scores = (vectors.astype(float) * vectors[q].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        out += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    return out


@pytest.mark.parametrize("row_values", [None, 300 * 48])
def test_recall_and_scores(spark, row_values):
    vectors = clustered(2000, 48)
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    index = index_vectors(table)
    found = {(r.query_id, r.vec_id): r for r in nearest_neighbours(index, index.where("id % 20 = 0"), 20, row_values).collect()}
    exact = expected(vectors, range(0, 2000, 20), 20)
    hits = [found[q, i] for q, _, i, _ in exact if (q, i) in found]
    assert len(found) == len(exact) and len(hits) >= 0.99 * len(exact)
    scores = {(q, i): s for q, _, i, s in exact}
    assert all(abs(row.score - scores[row.query_id, row.vec_id]) < 1e-12 for row in hits)


def test_bounds_hold_and_choose():
    """Nearly all true scores lie within the bound, and it leaves most vectors out."""
    vectors = clustered(4000, 64).astype(float)
    codes = Codes(*encode(3 * vectors))
    estimate, error = codes.estimate(vectors[7])
    exact = 3 * vectors @ vectors[7]
    assert (np.abs(estimate - exact) <= error).mean() > 0.99
    assert (estimate + error >= np.sort(exact)[-20]).mean() < 0.5


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, -2.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [1.0, None]),
        (8, [inf, 1.0]), (9, [nan, 1.0]), (10, [1.0, 2.0, 3.0]), (None, [5.0, 5.0]), (20, [1e30, 1e30]),
    ]
    index = index_vectors(spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA))
    found = nearest_neighbours(index, index.where("id % 10 = 0"), 3).orderBy("query_id", "rank").collect()
    got = {q: [r.vec_id for r in found if r.query_id == q] for q in (0, 4, 10, 20)}
    assert got == {0: [20, 1, 2], 4: [], 10: [], 20: [0, 1, 2]}


def test_empty_table(spark):
    index = index_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest_neighbours(index, index).count() == 0
