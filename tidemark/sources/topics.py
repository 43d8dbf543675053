"""Topic records: Kafka source options and the decoding that follows any Kafka read.

The functions below take a DataFrame with the Kafka source's columns (topic,
partition, offset, key, value, timestamp). It may come from
``spark.readStream.format("kafka")`` (see :func:`kafka_options`) or from a table
of captured records - transport and decoding are kept apart.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import utf8_text

RECORD_KEY = ["topic", "partition", "offset"]


def kafka_options(
    bootstrap_servers: str,
    topic: str | None = None,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    starting: str | Mapping[str, Mapping[str, int]] = "earliest",
    group_id_prefix: str | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic, a list, or a name pattern.

    ``starting`` is ``"earliest"``, ``"latest"`` or per-partition offsets
    ``{topic: {partition: offset}}`` (as from :func:`committed_starting_offsets`).
    New partitions are picked up by the source on every micro-batch. Records that
    the broker has dropped before they were read stop the stream.
    """
    chosen = [x is not None for x in (topic, topics, pattern)]
    if sum(chosen) != 1:
        raise ValueError("give exactly one of topic, topics or pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic is not None:
        opts["subscribe"] = topic
    elif topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    opts["startingOffsets"] = starting if isinstance(starting, str) else json.dumps(
        {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting.items()}
    )
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    return opts


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A streaming DataFrame of Kafka records with the given source options."""
    return spark.readStream.format("kafka").options(**options).load()


def distinct_records(records: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered copy is the same record.

    Copies are identical rows, so a hash ``distinct`` over the record key plus
    the wanted ``columns`` (all by default) collapses them map-side first; it
    avoids the sort that keying on a binary payload would need.
    """
    wanted = list(records.columns) if columns is None else [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
    return records.select(*wanted).distinct()


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, names compared exactly."""
    return records.where(F.col("topic") == F.lit(topic))


def of_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of a list of topics, names compared exactly."""
    return records.where(F.col("topic").isin(list(topics)))


def matching_topics(records: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches the regular expression."""
    anchored = "\\A(?:" + pattern + ")\\z"
    return records.where(F.col("topic").rlike(anchored))


def as_text(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` with the value decoded as UTF-8 (tombstones stay null)."""
    return records.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("value"))


def committed_starting_offsets(
    commits: DataFrame, group_id: str, topic: str, partitions: Iterable[int]
) -> dict[str, dict[str, int]]:
    """Kafka ``startingOffsets`` from a group's commits: ``-2`` (earliest) where a partition has none.

    The source wants every partition of the topic listed, so the caller names
    them. The result is bounded by their number.
    """
    rows = (
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .select("partition", "committed_offset")
        .dropDuplicates(["partition"])
        .collect()
    )
    committed = {r["partition"]: int(r["committed_offset"]) for r in rows}
    return {topic: {str(p): committed.get(p, -2) for p in sorted({*partitions, *committed})}}
