"""Tables read and written: replays in order, reloads, offsets, whole jobs; all rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.offsets import consumer_lag, partition_ranges
from tidemark.plans.catalog import year_ranking_rejects
from tidemark.sinks.tables import compact, current_rows, replace_keys, replace_load
from tidemark.sources import tables
from tidemark.sources.tables import ordered_stream
from tidemark.sources.topics import committed_starting_offsets, kafka_options


def test_spread_deals_out_thin_scans_only(spark):
    from tidemark.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    thin = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=cores)
    spread_thin = spread(thin)
    assert spread_thin.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_thin.collect()) == list(range(1000))
    assert spread(wide) is wide


def test_replays_keep_the_order_and_copies_together(spark, scratch):
    rows = spark.createDataFrame([(i % 50, str(i)) for i in range(100)], "at long, text string").repartition(4)
    batches = []
    query = ordered_stream(rows, "at", f"{scratch}/landing", rows_per_batch=20).writeStream.foreachBatch(
        lambda batch, _: batches.append(sorted(row.at for row in batch.collect()))
    )
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(batches) > 2 and sum(batches, []) == sorted(2 * list(range(50)))
    assert all(a[-1] < b[0] for a, b in zip(batches, batches[1:]))


def replayed(rows, scratch, rows_per_batch):
    """The values of column ``at`` in every batch of a replay."""
    batches = []
    query = ordered_stream(rows, "at", f"{scratch}/landing", rows_per_batch).writeStream.foreachBatch(
        lambda batch, _: batches.append([row.at for row in batch.collect()])
    )
    query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return batches


def test_replays_bring_rows_without_an_order_first(spark, scratch):
    rows = spark.createDataFrame([(None if i % 10 == 0 else i,) for i in range(100)], "at long").repartition(4)
    batches = replayed(rows, scratch, 20)
    assert len(batches) > 2 and batches[0].count(None) == 10
    assert sorted(at for batch in batches for at in batch if at is not None) == [i for i in range(100) if i % 10]


def test_large_batches_are_written_as_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10)
    batches = replayed(spark.range(200).select(F.col("id").alias("at")).repartition(4), scratch, 50)
    assert len(glob.glob(f"{scratch}/landing/*.parquet")) > 2 * len(batches) > 4
    assert all(max(a) < min(b) for a, b in zip(batches, batches[1:])) and sorted(sum(batches, [])) == list(range(200))


def test_replays_write_all_ranges_at_once(spark, scratch):
    rows, jobs_run = spark.range(1000).withColumnRenamed("id", "at"), []
    for rows_per_batch in (500, 50):
        spark.sparkContext.setJobGroup(f"replay {rows_per_batch}", "")
        ordered_stream(rows, "at", f"{scratch}/{rows_per_batch}", rows_per_batch)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay {rows_per_batch}")))
    assert jobs_run[0] == jobs_run[1] > 0


def test_replays_keep_the_order_where_files_cannot_be_dated(spark, scratch, monkeypatch):
    dated = tables._date_in_order

    def refused(spark, folder):
        dated(spark, folder)
        return sorted(glob.glob(f"{folder}/part-*"))

    monkeypatch.setattr(tables, "_date_in_order", refused)
    batches = replayed(spark.range(100).withColumnRenamed("id", "at"), scratch, 20)
    assert len(batches) > 2 and [at for batch in batches for at in sorted(batch)] == list(range(100))


def lines(spark, files):
    rows = [(name, i, value) for name, values in files.items() for i, value in enumerate(values, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_an_empty_load_clears_its_old_rows(spark, scratch):
    rows = spark.createDataFrame([("x", 1), ("y", 2), ("z", None)], "name string, load long")
    rows.write.partitionBy("load").parquet(f"{scratch}/t")
    replace_load(rows.limit(0), f"{scratch}/t", "load", 1)
    assert sorted(row.name for row in spark.read.parquet(f"{scratch}/t").select("name").collect()) == ["y", "z"]


def records(spark, offsets):
    return spark.createDataFrame(
        [(topic, p, o, None, None if o % 7 == 0 else b"v", None) for topic, p, found in offsets for o in found],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )


def commits(spark, rows):
    return spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long")


def test_lag_of_several_groups_on_one_partition(spark):
    log = records(spark, [("t", 0, [5, 6, 6, 7, 9]), ("t", 1, [0])])
    groups = [("a", "t", 0, 0), ("b", "t", 0, 6), ("c", "t", 0, 8), ("d", "t", 0, 12), ("e", "t", 0, 6), ("a", "gone", 0, 3)]
    found = {(r.group_id, r.topic): (r.log_end_offset, r.lag, r.pending) for r in consumer_lag(log, commits(spark, groups)).collect()}
    assert found == {
        ("a", "t"): (10, 10, 4), ("b", "t"): (10, 4, 3), ("c", "t"): (10, 2, 1), ("d", "t"): (10, 0, 0),
        ("e", "t"): (10, 4, 3), ("a", "gone"): (None, None, 0),
    }
    ranges = {r.partition: (r.first_offset, r.last_offset, r.records, r.redelivered, r.tombstones, r.missing)
              for r in partition_ranges(log).collect()}
    assert ranges == {0: (5, 9, 4, 1, 1, 1), 1: (0, 0, 1, 0, 1, 0)}


def test_starting_offsets_of_a_group(spark):
    assert committed_starting_offsets(commits(spark, [("g", "t1", 0, 6)]), "g", "t1", [0, 1]) == {"t1": {"0": 6, "1": -2}}


def test_the_ranking_table_refuses_long_labels(spark):
    ranked = spark.createDataFrame([("No99", "1999", 3), ("No100", "2000", 2)], "rank_label string, release_year string, num long")
    accepted, refused = year_ranking_rejects(ranked)
    assert [row.rank_label for row in accepted.collect()] == ["No99"] and [row.rank_label for row in refused.collect()] == ["No100"]


def test_job_arguments():
    args = jobs.arguments().parse_args(["hot-items", "in", "out", "--top", "5"])
    assert (args.input, args.output, args.size, args.slide, args.top) == ("in", "out", "60 minutes", "5 minutes", 5)
    assert jobs.arguments().parse_args(["decode-events", "b:1", "t", "out"]).start == "latest"
    assert jobs.arguments().parse_args(["consume-group", "b:1", "g", "t.*", "out"]).pattern == "t.*"
    with pytest.raises(SystemExit):
        jobs.arguments().parse_args(["year-ranking", "in", "out"])
    assert "failOnDataLoss" not in kafka_options("broker:9092", topic="t")


def test_a_compacted_table_holds_current_rows_only_and_takes_loads(spark, scratch):
    def load(path, day, *rows, keys=()):
        table = spark.createDataFrame([(name, value, day) for name, value in rows], "file string, value int, day int")
        covered = spark.createDataFrame([(name,) for name in {*keys, *(name for name, _ in rows)}], "file string")
        replace_keys(table, covered, path, "file", ["day"])

    read = lambda path: sorted(map(tuple, current_rows(spark, path, "file").select("file", "value", "day").collect()))
    old, new = f"{scratch}/old", f"{scratch}/new"
    load(old, 1, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    load(old, 2, ("a", 5), keys=["c"])
    compact(spark, old, new, "file", ["day"])
    assert read(new) == read(old) == [("a", 5, 2), ("b", 3, 1)]
    assert spark.read.parquet(f"{new}/rows").count() == 2
    load(new, 3, ("b", 6))
    assert read(new) == [("a", 5, 2), ("b", 6, 3)]
