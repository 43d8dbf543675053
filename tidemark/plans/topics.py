"""Queries over message-bus records (``kafka_messages``) and consumer commits.

Records carry Kafka's columns. A redelivered copy has the same (topic,
partition, offset) and is the same record, so every query first keeps one row
per record key. Topic names compare exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import EVENT_COLUMNS, decode_events, render_event
from tidemark.functions.text import split_commas, utf8_text
from tidemark.functions.times import HOUR_MS
from tidemark.operators import offsets
from tidemark.operators.watermarks import extracted_time, late_lines, leading_time, with_watermarks
from tidemark.operators.windows import tumbling_counts
from tidemark.plans.catalog import count_years, rank_years
from tidemark.session import scratch_path
from tidemark.sources import topics as src
from tidemark.sources.tables import read_table

SEC_EVENTS_TOPIC = "sec_events"
GAME_FEED_TOPIC = "game_feed"
TICK_TOPIC = "tick_lines"
TEST_TOPIC_PATTERN = "^test_([A-Za-z0-9]*)$"
TEST_TOPIC_LIST = ["test_A", "test_B"]
TAIL_GROUP = "tail_readers"
AUDIT_GROUP = "audit_batch"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kafka_messages")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_offsets")


def decoded_events(records: DataFrame) -> DataFrame:
    """``partition, offset, valid, reason`` and the four event fields for each distinct record."""
    d = decode_events(src.distinct_records(records, ["value"]), "value", "_d")
    return d.select(
        "partition",
        "offset",
        F.col("_d.reason").isNull().alias("valid"),
        F.col("_d.reason").alias("reason"),
        *[F.col("_d")[c].alias(c) for c in EVENT_COLUMNS],
    )


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Security event messages decoded into typed fields, undecodable ones flagged and quarantined."""
    decoded = decoded_events(src.of_topic(messages(spark, folder), SEC_EVENTS_TOPIC))
    quarantine = scratch_path(spark, "event_quarantine")
    decoded.where(~F.col("valid")).select("partition", "offset", "reason").write.parquet(quarantine)
    return decoded.drop("reason")


def event_type_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded security events per clock hour of event time and event type."""
    decoded = decoded_events(src.of_topic(messages(spark, folder), SEC_EVENTS_TOPIC)).where("valid")
    return tumbling_counts(decoded, ["event_type"], "event_ms", HOUR_MS, "event_count").select(
        "window_end", "event_type", "event_count"
    )


def rendered_events(decoded: DataFrame) -> DataFrame:
    return decoded.where("valid").select(
        "partition", "offset", *EVENT_COLUMNS, render_event(*[F.col(c) for c in EVENT_COLUMNS]).alias("rendered")
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition it committed on."""
    return offsets.consumer_lag(messages(spark, folder), commits(spark, folder))


def topic_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every topic partition's retained records."""
    return offsets.partition_ranges(messages(spark, folder))


def topic_subscribe_list(spark: SparkSession, folder: str) -> DataFrame:
    """Text records of a fixed list of topics."""
    return src.as_text(src.distinct_records(src.of_topics(messages(spark, folder), TEST_TOPIC_LIST), ["value"]))


def feed_lines(records: DataFrame) -> DataFrame:
    """Catalogue lines of the feed topic that split into exactly eight fields, as ``release_date``."""
    lines = src.distinct_records(records, ["value"]).where(F.col("value").isNotNull())
    fields = lines.select(split_commas(utf8_text(F.col("value"))).alias("_f"))
    return fields.where(F.size("_f") == 8).select(F.col("_f")[5].alias("release_date"))


def feed_year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year ranking over catalogue lines arriving on the game_feed topic."""
    lines = feed_lines(src.of_topic(messages(spark, folder), GAME_FEED_TOPIC))
    return rank_years(count_years(lines)).drop("rank")


def tick_lines(records: DataFrame) -> DataFrame:
    """Distinct timestamped-line records: partition, offset, decoded line, and its own time if usable."""
    lines = src.distinct_records(records, ["value"]).select("partition", "offset", utf8_text(F.col("value")).alias("line"))
    return lines.withColumn("event_ms", leading_time(F.col("line")))


def line_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The leading epoch-millisecond time of each timestamped line (0 without a comma)."""
    lines = src.distinct_records(src.of_topic(messages(spark, folder), TICK_TOPIC), ["value"])
    decoded = lines.select("partition", "offset", utf8_text(F.col("value")).alias("line"))
    return decoded.withColumn("event_ms", extracted_time(F.col("line")))


def line_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, the punctuated watermark after each timestamped line."""
    lines = tick_lines(src.of_topic(messages(spark, folder), TICK_TOPIC))
    return with_watermarks(lines).select("partition", "offset", "event_ms", "watermark")


def line_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped lines per clock hour of their own time; lines without a usable time are left out."""
    lines = tick_lines(src.of_topic(messages(spark, folder), TICK_TOPIC)).where(F.col("event_ms").isNotNull())
    return tumbling_counts(lines, [], "event_ms", HOUR_MS, "line_count").select("window_end", "line_count")


def late_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrive after their partition's watermark has passed the end of their hour, kept in a table."""
    late = late_lines(tick_lines(src.of_topic(messages(spark, folder), TICK_TOPIC)))
    target = scratch_path(spark, "late_lines")
    late.select("partition", "offset", "event_ms", "watermark_ms").write.parquet(target)
    return spark.read.parquet(target)


def _utf8(col: str) -> str:
    """DuckDB text of UTF-8 bytes, each maximal invalid subsequence as U+FFFD.

    DuckDB's lenient decode writes '?' for an invalid subsequence, so genuine '?'
    bytes are swapped for U+E000 first (on byte boundaries of the hex form) and
    swapped back after the '?' marks have become U+FFFD. DuckDB marks a truncated
    multi-byte sequence once per byte rather than once, so the statement is exact
    where invalid bytes stand alone, as in stray byte-order marks.
    """
    spaced = f"regexp_replace(hex({col}), '(..)', '\\1 ', 'g')"
    guarded = f"unhex(replace(replace({spaced}, '3F ', 'EE8080 '), ' ', ''))"
    return f"replace(replace(decode({guarded}, 'replace'), '?', chr(65533)), chr(57344), '?')"


# DuckDB statements of what the queries above return.
_DISTINCT_SQL = """
SELECT * FROM kafka_messages WHERE topic = '{topic}'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS redelivered,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM kafka_messages GROUP BY 1, 2
"""

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM kafka_messages GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.log_end_offset,
       CASE WHEN e.log_end_offset IS NULL THEN NULL ELSE greatest(e.log_end_offset - c.committed_offset, 0) END AS lag,
       (SELECT count(DISTINCT m."offset") FROM kafka_messages m
         WHERE m.topic = c.topic AND m."partition" = c."partition" AND m."offset" >= c.committed_offset) AS pending
FROM consumer_offsets c LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
"""

TOPIC_SUBSCRIBE_LIST_SQL = f"""
SELECT topic, "partition", "offset", {_utf8('value')} AS value FROM kafka_messages
WHERE topic IN ('test_A', 'test_B')
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

LINE_TIMESTAMPS_SQL = f"""
SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE {_utf8('value')} END AS line,
       CASE WHEN value IS NULL OR position(',' IN {_utf8('value')}) = 0 THEN 0
            WHEN regexp_full_match(split_part({_utf8('value')}, ',', 1), '-?[0-9]+')
            THEN TRY_CAST(split_part({_utf8('value')}, ',', 1) AS BIGINT) END AS event_ms
FROM ({_DISTINCT_SQL.format(topic='tick_lines')})
"""


FEED_YEAR_RANKING_SQL = f"""
WITH lines AS (
  SELECT string_split({_utf8('value')}, ',') AS f FROM ({_DISTINCT_SQL.format(topic='game_feed')}) WHERE value IS NOT NULL
), years AS (
  SELECT substr(f[6], 1, 4) AS release_year, count(*) AS num FROM lines
  WHERE len(f) = 8 AND f[6] <> 'unknown' AND length(f[6]) >= 4 GROUP BY 1
)
SELECT 'No' || (row_number() OVER (ORDER BY num DESC, release_year) - 1) AS rank_label, release_year, num FROM years
"""

_TICKS_SQL = f"""
SELECT "partition", "offset", {_utf8('value')} AS line,
       CASE WHEN position(',' IN {_utf8('value')}) > 0 AND regexp_full_match(split_part({_utf8('value')}, ',', 1), '-?[0-9]+')
            THEN TRY_CAST(split_part({_utf8('value')}, ',', 1) AS BIGINT) END AS event_ms
FROM ({_DISTINCT_SQL.format(topic='tick_lines')})
"""

LINE_WATERMARKS_SQL = f"""
SELECT "partition", "offset", event_ms,
       max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS watermark
FROM ({_TICKS_SQL})
"""

LINE_HOURLY_COUNTS_SQL = f"""
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end, count(*) AS line_count
FROM ({_TICKS_SQL}) WHERE event_ms IS NOT NULL GROUP BY 1
"""

LATE_LINE_ROWS_SQL = f"""
SELECT "partition", "offset", event_ms, watermark_ms FROM (
  SELECT *, max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM ({_TICKS_SQL})
) WHERE event_ms IS NOT NULL AND (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 <= watermark_ms
"""
