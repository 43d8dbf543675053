"""Visits and next views of made-up users, cut at their limits."""

from __future__ import annotations

import random

from tidemark.jobs import arguments
from tidemark.plans import visits
from tidemark.plans.visits import next_views, sessions
from tidemark.session import materialize

LOG = "user_id long, item_id long, behavior string, ts_sec long, log_offset long"


def test_a_pause_of_the_limit_does_not_end_a_visit(spark):
    times = [-1, 1799, 3599, 5400, 5400, 9000]
    rows = [(1, i % 2, "pv" if i else None, t, i) for i, t in enumerate(times)] + [(2, 7, "buy", 100, 50)] * 3
    found = sorted(map(tuple, sessions(spark.createDataFrame(rows, LOG)).collect()))
    assert found == [
        (1, -1000, 3_599_000, 3, 2, 0, 2), (1, 5_400_000, 5_400_000, 2, 2, 0, 2), (1, 9_000_000, 9_000_000, 1, 1, 0, 1),
        (2, 100_000, 100_000, 1, 0, 1, 1),
    ]


def test_views_follow_each_other_across_pieces(spark):
    pick = random.Random(3)
    rows = [(pick.choice([1, 1, 1, 2, 3]), pick.randrange(5), "pv", pick.randrange(60), i) for i in range(400)]
    expected = []
    for user in (1, 2, 3):
        items = [row[1] for row in sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[4]))]
        expected += zip(items, items[1:])
    for piece_rows in (17, 1000):
        found = next_views(spark.createDataFrame(rows + rows[:50], LOG), piece_rows).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], LOG)
    assert sessions(empty).collect() == next_views(empty).collect() == []


def test_the_job_takes_another_pause(spark):
    args = arguments().parse_args(["user-sessions", "log", "visits", "--pause", "10"])
    rows = [(1, 1, "pv", t, t) for t in (0, 10, 21)]
    assert sorted(row.actions for row in sessions(spark.createDataFrame(rows, LOG), args.pause).collect()) == [1, 2]


def test_visits_join_across_stretches_of_the_log(spark):
    pick = random.Random(5)
    # Made-up actions of two users around the ends of many stretches of 240 seconds, some of them far longer visits.
    rows = [(pick.choice([1, 2]), pick.randrange(4), pick.choice(["pv", "buy", None]), pick.randrange(-2000, 4000), i) for i in range(700)]
    expected = []
    for user in (1, 2):
        own, runs = sorted((r for r in rows if r[0] == user), key=lambda r: r[3]), []
        for row in own:
            if not runs or row[3] - runs[-1][-1][3] > 10:
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            did = [r[2] for r in run]
            expected.append((user, run[0][3] * 1000, run[-1][3] * 1000, len(run), did.count("pv"), did.count("buy"), len({r[1] for r in run})))
    assert sorted(map(tuple, sessions(spark.createDataFrame(rows + rows[:99], LOG), 10).collect())) == sorted(expected)


def test_the_log_is_shuffled_once_for_visits_within_a_stretch(spark, monkeypatch):
    written = []
    monkeypatch.setattr(visits, "materialize", lambda df, name: written.append(df) or materialize(df, name))
    sessions(spark.createDataFrame([(1, 1, "pv", 1, 1)], LOG))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
