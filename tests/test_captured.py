"""Captured topics read as a stream: by partition, from any position, with topics and partitions that come later."""

from __future__ import annotations

from datetime import datetime, timezone

from tidemark.plans.streams import LIVE_FROM, live_event_decode_job
from tidemark.plans.topics import event_decode
from tidemark.schemas import TOPIC_RECORD
from tidemark.sources.captured import capture, captured_stream, positions_at
from tidemark.streaming.batches import run_available


def at(second):
    return datetime(2026, 3, 2, 0, 0, second, tzinfo=timezone.utc)


def records(spark, *stretches):
    rows = [(topic, p, o, None, f"{topic}{p}-{o}".encode(), at(o % 60)) for topic, p, a, b in stretches for o in range(a, b)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


class Reads:
    """Runs a stream over the capture and keeps what each run delivers."""

    def __init__(self, spark, folder, **options):
        self.spark, self.folder, self.options, self.got = spark, folder, options, []

    def run(self):
        batch = []

        def keep(df, _):
            for row in df.collect():
                assert row.value == f"{row.topic}{row.partition}-{row.offset}".encode() and row.timestamp.second == row.offset % 60
                batch.append((row.topic, row.partition, row.offset))

        stream = captured_stream(self.spark, f"{self.folder}/capture", **self.options)
        run_available(stream, keep, f"{self.folder}/checkpoint")
        return sorted(batch)


def places(*stretches):
    return [(topic, p, o) for topic, p, a, b in stretches for o in range(a, b)]


def test_new_topics_and_partitions_are_picked_up(spark, scratch):
    reads = Reads(spark, scratch, pattern="a|b=.*", starting="earliest")
    capture(records(spark, ("a", 0, 5, 9), ("ab", 0, 0, 3)), f"{scratch}/capture")
    assert reads.run() == places(("a", 0, 5, 9))
    assert reads.run() == []
    capture(records(spark, ("a", 0, 9, 12), ("a", 1, 70, 72), ("b=/1", 0, 0, 2)), f"{scratch}/capture")
    assert reads.run() == places(("a", 0, 9, 12), ("a", 1, 70, 72), ("b=/1", 0, 0, 2))


def test_latest_skips_what_is_there_at_the_first_start_only(spark, scratch):
    reads = Reads(spark, scratch)
    capture(records(spark, ("a", 0, 0, 4)), f"{scratch}/capture")
    assert reads.run() == []
    capture(records(spark, ("a", 0, 4, 6), ("a", 1, 0, 2)), f"{scratch}/capture")
    assert reads.run() == places(("a", 0, 4, 6), ("a", 1, 0, 2))


def test_starts_at_a_time(spark, scratch):
    messages = records(spark, ("a", 0, 0, 10), ("a", 1, 8, 12))
    capture(messages, f"{scratch}/capture")
    starting = positions_at(messages, at(6))
    assert starting == {"a": {"0": 6}}
    assert Reads(spark, scratch, starting=starting).run() == places(("a", 0, 6, 10), ("a", 1, 8, 12))


def test_live_decoding_starts_where_each_partition_stood(spark, data_dir):
    folder = f"{data_dir}/odd"
    log = spark.read.parquet(f"{folder}/kafka_messages.parquet").where("topic = 'sec_events'").collect()
    before = {}
    for row in log:
        if row.timestamp.astimezone(timezone.utc) < LIVE_FROM:
            before[row.partition] = max(row.offset, before.get(row.partition, -1))
    decoded = event_decode(spark, folder).where("valid").drop("valid").collect()
    expected = sorted((tuple(row) for row in decoded if row.offset > before.get(row.partition, -1)), key=repr)
    found = sorted((tuple(row) for row in live_event_decode_job(spark, folder).collect()), key=repr)
    assert found == expected and 0 < len(found) < len(decoded)
