"""Rows written by tasks that fail, run again or repeat a batch are read exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks.committed import CommittedFiles, _StreamWriter, archive_stream, committed_rows
from tidemark.sources.tables import folder_stream

NUMBERS = StructType().add("id", "long")


def ids(spark, path):
    return sorted(row.id for row in committed_rows(spark, path, NUMBERS).collect())


@pytest.fixture
def sink(spark, scratch):
    spark.dataSource.register(CommittedFiles)
    return f"{scratch}/sink"


def test_writes_add_up(spark, sink):
    assert ids(spark, sink) == []
    spark.range(0, 10, 1, 3).write.format("committed_files").mode("append").save(sink)
    spark.range(10, 15, 1, 2).where("id > 12").write.format("committed_files").mode("append").save(sink)
    assert ids(spark, sink) == [*range(10), 13, 14]
    with pytest.raises(PySparkException):
        spark.range(3).write.format("committed_files").mode("overwrite").save(sink)
    assert ids(spark, sink) == [*range(10), 13, 14]


def test_a_broken_write_leaves_nothing_to_read(spark, sink):
    spark.range(3).write.format("committed_files").mode("append").save(sink)
    failing = spark.range(0, 40_000, 1, 4).select(F.when(F.col("id") == 39_999, F.raise_error(F.lit("made-up failure")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        failing.write.format("committed_files").mode("append").save(sink)
    assert ids(spark, sink) == [0, 1, 2]


def test_files_of_a_lost_task_do_not_count(spark, sink):
    spark.range(3).write.format("committed_files").mode("append").save(sink)
    lost = spark.range(100, 105).toArrow().to_batches()
    _StreamWriter(sink).write(iter(lost))  # it never reports back
    assert len(os.listdir(f"{sink}/rows")) > 1 and ids(spark, sink) == [0, 1, 2]


def test_a_repeated_batch_counts_once(spark, sink, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    stream = lambda: folder_stream(spark, landing, NUMBERS, files_per_batch=1)
    spark.range(0, 20, 1, 2).write.parquet(landing)
    archive_stream(stream(), sink, checkpoint)
    assert ids(spark, sink) == [*range(20)]
    # The stop came after the sink's commit and before the stream's own.
    last = max((name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    spark.range(20, 25, 1, 1).write.mode("append").parquet(landing)
    archive_stream(stream(), sink, checkpoint)
    assert ids(spark, sink) == [*range(25)]
