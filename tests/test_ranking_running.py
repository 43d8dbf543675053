"""Top-N, full rankings and running aggregates against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.ranking import full_rank, top_n


def ranking_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        for key in rnd.sample(range(1000), 60 if g else 400):
            rows.append((g, key, rnd.randint(1, 5)))
    return rows


def python_ranks(rows):
    by_group = defaultdict(list)
    for g, key, c in rows:
        by_group[g].append((-c, key))
    out = {}
    for g, items in by_group.items():
        for r, (_, key) in enumerate(sorted(items)):
            out[(g, key)] = r
    return out


def test_full_rank_is_exact_with_ties_and_a_big_group(spark):
    rows = ranking_rows()
    df = spark.createDataFrame(rows, "g int, key long, c long")
    got = {(r["g"], r["key"]): r["rank"] for r in full_rank(df, ["g"], "c", "key", piece_rows=40).collect()}
    assert got == python_ranks(rows)


def test_more_rows_are_ranked_by_more_tasks(spark):
    df = spark.range(2000).selectExpr("1 g", "id key", "1L c")
    assert full_rank(df, ["g"], "c", "key", piece_rows=40).rdd.getNumPartitions() == 50


def test_top_n_is_prefix_of_full_rank(spark):
    rows = ranking_rows(11)
    df = spark.createDataFrame(rows, "g int, key long, c long")
    top = top_n(df, ["g"], [F.desc("c"), F.asc("key")], 3)
    expected = {k: r for k, r in python_ranks(rows).items() if r < 3}
    assert {(r["g"], r["key"]): r["rank"] for r in top.collect()} == expected


def brute_running(rows, how, include_current, base=None):
    out = {}
    for i, (g, order, v) in enumerate(rows):
        if include_current:
            earlier = [x for x in rows if x[0] == g and x[1] <= order]
        else:
            earlier = [x for x in rows if x[0] == g and x[1] < order]
        start = (base or {}).get(g)
        if how == "count":
            out[i] = len(earlier) + (start or 0)
        elif how == "sum":
            out[i] = sum(x[2] for x in earlier) + (start or 0)
        else:
            vals = [x[2] for x in earlier if x[2] is not None] + ([start] if start is not None else [])
            out[i] = max(vals) if vals else None
    return out
