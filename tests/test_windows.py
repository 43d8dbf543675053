"""Sliding and tumbling window counts against a brute-force count of every window."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions.times import duration_ms
from tidemark.operators import windows
from tidemark.operators.windows import explode_sliding, sliding_counts, sliding_uniques, tumbling_counts
from tidemark.session import materialize

SIZE = duration_ms("60 minutes")
SLIDE = duration_ms("5 minutes")


def brute_sliding(rows, size, slide):
    counts = Counter()
    for key, t in rows:
        start = t - (t % slide)
        while start > t - size:
            counts[(key, start + size)] += 1
            start -= slide
    return counts


def as_counter(df, key="key", end="window_end", count="count"):
    return Counter({(r[key], r[end]): r[count] for r in df.collect()})


def test_sliding_counts_match_brute_force_with_edges(spark):
    # Window boundaries, negative times and a key repeated many times.
    rows = [(1, 0), (1, 299_999), (1, 300_000), (2, 3_599_999), (2, 3_600_000), (3, -1), (3, -300_001)]
    rows += [(9, 1_000_000)] * 50
    df = spark.createDataFrame(rows, "key long, t long")
    got = as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE))
    assert got == brute_sliding(rows, SIZE, SLIDE)


def test_every_row_lands_in_twelve_windows(spark):
    rows = [(k % 3, k * 77_777) for k in range(200)]
    df = spark.createDataFrame(rows, "key long, t long")
    got = sliding_counts(df, ["key"], "t", SIZE, SLIDE)
    assert sum(r["count"] for r in got.collect()) == 12 * len(rows)
    assert explode_sliding(df, "t", SIZE, SLIDE).count() == 12 * len(rows)


def test_size_not_multiple_of_slide(spark):
    rows = [(1, t) for t in (0, 100, 250, 399, 1234)]
    df = spark.createDataFrame(rows, "key long, t long")
    got = as_counter(sliding_counts(df, ["key"], "t", 250, 100))
    assert got == brute_sliding(rows, 250, 100)


def test_tumbling_counts(spark):
    rows = [(1, 0), (1, 3_599_999), (1, 3_600_000), (2, -1)]
    df = spark.createDataFrame(rows, "key long, t long")
    got = as_counter(tumbling_counts(df, ["key"], "t", "1 hour"))
    assert got == Counter({(1, 3_600_000): 2, (1, 7_200_000): 1, (2, 0): 1})


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-10_000_000, 10_000_000)), min_size=1, max_size=60))
def test_sliding_counts_property(spark, rows):
    df = spark.createDataFrame(rows, "key long, t long")
    assert as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE)) == brute_sliding(rows, SIZE, SLIDE)


def test_unique_members_of_sliding_windows(spark):
    # Each of 10,000 users is in all three slots, so merged windows must not count them again.
    many = spark.range(30_000).selectExpr("'many' AS key", "id % 10000 AS user", "id % 3 * 1000 AS ms")
    few = spark.createDataFrame([("few", 1, 0), ("few", 1, 2500), ("few", 2, 1000), ("few", None, 0)], many.schema)
    found = sliding_uniques(many.union(few), ["key"], "ms", "user", 2000, 1000, "users").collect()
    assert {r.window_end: r.users for r in found if r.key == "few"} == {1000: 1, 2000: 2, 3000: 2, 4000: 1}
    many = {r.window_end: r.users for r in found if r.key == "many"}
    assert set(many) == {1000, 2000, 3000, 4000} and all(abs(users - 10_000) <= 300 for users in many.values())


def test_windows_are_never_shuffled(spark, capsys):
    # Rows have up to twelve times as many windows, so these must be made after the last exchange.
    df = spark.createDataFrame([(1, 7, 0), (2, 7, 300_000)], "key long, user long, t long")
    counts = sliding_counts(df, ["key"], "t", SIZE, SLIDE)
    for found in (counts, sliding_uniques(df, ["key"], "t", "user", SIZE, SLIDE)):
        found.explain()
        plan = capsys.readouterr().out
        assert "Exchange" in plan[plan.index("Generate explode") :] and "Exchange" not in plan[: plan.index("Generate explode")]


def test_more_rows_are_counted_by_more_tasks(spark, monkeypatch):
    # Few shuffle partitions must not make the tasks of a large log large.
    written = []
    monkeypatch.setattr(windows, "materialize", lambda df, name: written.append(df) or materialize(df, name))
    monkeypatch.setattr(windows, "COUNTED_ROWS", 20, raising=False)
    df = spark.range(1000).selectExpr("id % 7 key", f"id * {SLIDE // 3} t")
    assert as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE)) == brute_sliding([(i % 7, i * (SLIDE // 3)) for i in range(1000)], SIZE, SLIDE)
    assert written[0].rdd.getNumPartitions() == 50


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(-20, 40), st.booleans()), min_size=1, max_size=60))
def test_leaders_keep_the_largest_counts_of_every_window(spark, rows):
    df = spark.createDataFrame([(k, slot * 300_000, stays) for k, slot, stays in rows], "key long, t long, stays boolean")
    every = as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE))
    kept = as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE, leaders=2))
    spared = as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE, leaders=2, sure=df["stays"]))
    staying = as_counter(sliding_counts(df.where("stays"), ["key"], "t", SIZE, SLIDE))

    def leading(counts):
        ends = {end for _, end in counts}
        return {end: sorted((-n, k) for (k, e), n in counts.items() if e == end)[:2] for end in ends}

    assert leading(kept) == leading(every) == leading(spared)
    assert kept.items() <= every.items()
    assert all((k, end) in spared for end, places in leading(staying).items() for _, k in places)


def test_counts_far_from_leading_are_left_out(spark):
    rows = [(k, 0) for k in range(1, 4) for _ in range(5)] + [(k, 0) for k in range(10, 200)]
    df = spark.createDataFrame(rows, "key long, t long")
    assert {k for k, _ in as_counter(sliding_counts(df, ["key"], "t", SIZE, SLIDE, leaders=3))} == {1, 2, 3}


def test_late_rows_count_in_the_windows_that_are_still_open(spark):
    hour, slide = 3_600_000, 300_000
    rows = [(1, 10, None), (1, 20, 5), (1, 30, slide), (1, 40, 3 * slide + 7), (1, 50, hour), (2, 60, 12 * hour), (2, hour, hour - 1)]
    expected = {}
    for key, at, closed in rows:
        for end in range(at - at % slide + slide, at - at % slide + hour + 1, slide):
            if closed is None or end > closed:
                expected[key, end] = expected.get((key, end), 0) + 1
    late = spark.createDataFrame(rows, "key long, at long, closed long")
    found = sliding_counts(late, ["key"], "at", hour, slide, closed_ms="closed").collect()
    assert sorted((r["key"], r["window_end"], r["count"]) for r in found) == sorted((*k, n) for k, n in expected.items())
