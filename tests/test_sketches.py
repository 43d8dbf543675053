"""Frequent-item summaries against exact counts on small, skewed made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd

from tidemark.operators.sketches import _task_summaries, counters_for, frequent_items


def _rows(seed: int = 7) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    rows = []
    for group, n in ((0, 3000), (1, 400), (2, 5)):
        for _ in range(n):
            # One hot item per group, a warm one, and a long tail of singletons.
            u = rng.random()
            item = 1 if u < 0.3 else 2 if u < 0.45 else rng.randrange(3, 5000)
            rows.append((group, item))
    rows.append((1, None))
    return rows


def _check_bounds(estimates: dict, truth: dict, sizes: dict, eps: float) -> None:
    for (g, item), est in estimates.items():
        true = truth[(g, item)]
        assert est <= true
        assert est >= true - eps * sizes[g]
    for (g, item), true in truth.items():
        if true > eps * sizes[g]:
            assert (g, item) in estimates


def test_frequent_items_error_bounds(spark):
    eps = 0.01
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, item long").repartition(5)
    got = frequent_items(df, ["g"], "item", eps).collect()
    truth = Counter(rows)
    sizes = Counter(g for g, _ in rows)
    estimates = {(r["g"], r["item"]): r["est_count"] for r in got}
    assert {r["g"]: r["group_rows"] for r in got} == dict(sizes)
    assert max(Counter(g for g, _ in estimates).values()) <= counters_for(eps)
    _check_bounds(estimates, truth, sizes, eps)


def test_frequent_items_whole_input(spark):
    eps = 0.05
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "g long, item long").repartition(3)
    got = frequent_items(df, [], "item", eps).collect()
    truth = Counter(item for _, item in rows)
    estimates = {r["item"]: r["est_count"] for r in got}
    n = len(rows)
    for item, est in estimates.items():
        assert truth[item] - eps * n <= est <= truth[item]
    for item, true in truth.items():
        if true > eps * n:
            assert item in estimates


def test_task_summary_merges_and_prunes_across_batches():
    k = 10
    rows = _rows(seed=11)
    frame = pd.DataFrame(rows, columns=["g", "item"])
    batches = [frame.iloc[i : i + 97] for i in range(0, len(frame), 97)]
    counters, markers = _task_summaries(["g"], "item", k, floor_rows=50)(iter(batches))
    sizes = markers.set_index("g")["rows"].to_dict()
    assert sizes == dict(Counter(g for g, _ in rows))
    assert counters.groupby("g").size().max() <= k
    truth = Counter(rows)
    estimates = {(g, None if pd.isna(i) else int(i)): c for g, i, c in counters[["g", "item", "count"]].itertuples(index=False)}
    _check_bounds(estimates, truth, sizes, 1.0 / (k + 1))
