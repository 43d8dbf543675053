"""Audits of topic partitions: retained offset ranges, redeliveries, gaps and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.topics import RECORD_KEY


def partition_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, redelivered copies, tombstones, gaps, time span.

    Copies of a record are collapsed first (one shuffle on the record key, combined
    map-side), then the partition summary is a second, small aggregation.
    """
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("value").isNull().cast("int")).alias("_tomb"),
        F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"),
    )
    return (
        per_record.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum("_copies").alias("_rows"),
            F.sum("_tomb").cast("bigint").alias("tombstones"),
            F.min("_t0").alias("first_time"),
            F.max("_t1").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("_rows") - F.col("records")).alias("redelivered"),
            "tombstones",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            "first_time",
            "last_time",
        )
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): log end, lag (never negative) and pending distinct records.

    The committed offsets of a partition cut it into intervals. Every record is
    counted once, in its interval, and a group's pending records are those of
    the intervals from its own commit on, however many groups read the topic.
    """
    place = ["topic", "partition"]
    commits = commits.select("group_id", *place, "committed_offset")
    bounds = commits.groupBy(*place).agg(F.sort_array(F.collect_set("committed_offset")).alias("bounds"))
    intervals = (
        records.select(*place, "offset")
        .distinct()
        .join(bounds, place, "left")
        # The number of commits at or below the offset.
        .withColumn("interval", F.size(F.filter("bounds", lambda b: b <= F.col("offset"))))
        .groupBy(*place, "interval")
        .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
    )
    logs = intervals.groupBy(*place).agg(
        (F.max("last") + 1).alias("log_end_offset"), F.collect_list(F.struct("interval", "n")).alias("counts")
    )
    own = F.array_position("bounds", F.col("committed_offset"))
    from_own = F.filter("counts", lambda c: c["interval"] >= own)
    pending = F.aggregate(from_own, F.lit(0).cast("bigint"), lambda total, c: total + c["n"])
    lag = F.when(F.col("log_end_offset").isNotNull(), F.greatest(F.col("log_end_offset") - F.col("committed_offset"), F.lit(0)))
    return (
        commits.join(bounds, place)
        .join(logs, place, "left")
        .select(
            "group_id", *place, "committed_offset", "log_end_offset", lag.alias("lag"),
            F.coalesce(pending, F.lit(0)).cast("bigint").alias("pending"),
        )
    )
