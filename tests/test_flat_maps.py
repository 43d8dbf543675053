"""Flat maps called from SQL, with and without ordered partitions; the rows are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tidemark.functions.flat_maps import register_flat_map


@pytest.fixture
def log(spark):
    rows = [(host, at, None if at % 7 == 3 else "up" if at // 3 % 2 else "down") for host in ("a", "b", None) for at in range(20)]
    spark.createDataFrame(rows[::-1], "host string, at int, status string").repartition(5).createOrReplaceTempView("made_up_log")
    return rows


def changes():
    before = "new"

    def apply(row):
        nonlocal before
        if row.status != before:
            yield before, row.status
        before = row.status

    return apply


def test_ordered_partitions_remember_earlier_rows(spark, log):
    register_flat_map(spark, "status_changes", changes, "before string, after string")
    found = spark.sql("SELECT * FROM status_changes(TABLE(made_up_log) PARTITION BY host ORDER BY (at), 'host, at')")
    assert found.dtypes == [("host", "string"), ("at", "int"), ("before", "string"), ("after", "string")]
    expected, state = [], {}
    for host, at, status in log:
        if status != state.get(host, "new"):
            expected.append((host, at, state.get(host, "new"), status))
        state[host] = status
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_any_number_of_rows_for_each(spark, log):
    register_flat_map(spark, "letters", lambda: lambda row: [(letter,) for letter in row.status or ""], "letter string")
    found = spark.sql("SELECT letter FROM letters(TABLE(made_up_log))").collect()
    assert sorted(row.letter for row in found) == sorted("".join(status or "" for _, _, status in log))


def test_unknown_columns_are_refused(spark, log):
    register_flat_map(spark, "nothing", lambda: lambda row: [], "x int")
    with pytest.raises(PySparkException, match="no such columns to keep: place"):
        spark.sql("SELECT * FROM nothing(TABLE(made_up_log), 'host, place')")
