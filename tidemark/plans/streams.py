"""Queries answered by running a streaming job over a table read as a stream.

Each function starts the job on a fresh folder below the session's checkpoint
root, lets it process everything the source holds (``availableNow``), and
returns the job's output table. The jobs themselves live in
:mod:`tidemark.streaming`; they run unchanged against a continuously fed
source.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import behavior, catalog, topics, words
from tidemark.session import scratch_path, use_utc
from tidemark.sinks.committed import archive_stream, committed_rows
from tidemark.functions.times import HOUR_MS
from tidemark.sources.captured import capture, captured_stream, positions, positions_at
from tidemark.sources.topics import matching_topics, of_topic
from tidemark.streaming.catalog import run_year_ranking_stream
from tidemark.streaming.conversion import ItemConversionStream
from tidemark.streaming.events import EventCountStream, EventLeaderStream, LineWindowStream
from tidemark.sources.tables import ordered_stream, read_table, table_stream
from tidemark.streaming.ranking import ItemRankingStream
from tidemark.streaming.topics import (
    EventDecodeStream,
    GroupTail,
    TopicArchive,
    TopicTail,
    captured_records,
    ordered_records,
)
from tidemark.streaming.views import run_hot_items_stream
from tidemark.streaming.words import run_running_word_count_stream, run_word_totals_stream

AGENT_TOPIC = "agent_events"
#: When the live decoding of security events starts.
LIVE_FROM = datetime(2026, 3, 5, tzinfo=timezone.utc)


def stream_sliding_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item view counts of sliding hour windows, late views dropped by the arrival watermark."""
    job = run_hot_items_stream(spark, folder, scratch_path(spark, "stream_sliding_item_counts"), ("counts",))
    return job.counts().select("item_id", "window_end", "view_count")


def stream_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 items of every sliding hour window, each window ranked once when it closes."""
    job = run_hot_items_stream(spark, folder, scratch_path(spark, "stream_hot_items"), ("top",))
    return job.top().select("window_end", "rank", "item_id", "view_count")


def stream_item_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every item ranked by its views so far over the log read as a stream, as the view of the ranking tells after the last row."""
    root = scratch_path(spark, "item_ranking")
    job = ItemRankingStream(spark, root, f"item_ranking_{root.rsplit('-', 1)[1]}")
    log = read_table(spark, folder, "user_behavior").select("log_offset", "item_id", "behavior")
    job.run(ordered_stream(log, "log_offset", f"{root}/landing"))
    job.latest()
    return spark.sql(f"SELECT rank, item_id, view_count FROM {job.name}")


def stream_item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many users viewed each item and then carted, favourited or bought it, counted over the log read as a stream."""
    root = scratch_path(spark, "item_conversion")
    job = ItemConversionStream(spark, root)
    log = read_table(spark, folder, "user_behavior").select("log_offset", "item_id", "user_id", "behavior", "ts_sec")
    job.run(ordered_stream(log, "log_offset", f"{root}/landing"))
    return job.items()


def late_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the streaming hot items: views that missed some of their windows."""
    job = run_hot_items_stream(spark, folder, scratch_path(spark, "late_view_rows"), ("late",))
    return job.late().select("log_offset", "item_id", "event_ms", "watermark_ms", "missed_windows")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals maintained in checkpointed state over the line feed read as a stream."""
    job = run_word_totals_stream(spark, folder, scratch_path(spark, "stream_word_count"))
    return job.totals().select("word", "count")


def running_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's running total after every token of the line feed read as a stream."""
    job = run_running_word_count_stream(spark, folder, scratch_path(spark, "running_word_count_job"))
    return job.running()


def line_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The line feed read as a stream and archived in files that count only once their whole batch is written."""
    root = scratch_path(spark, "line_archive_job")
    lines = table_stream(spark, folder, "text_lines").select("line_id", "recv_time", "source", "value")
    archive_stream(lines, f"{root}/lines", f"{root}/checkpoint")
    return committed_rows(spark, f"{root}/lines", lines.schema)


def stream_year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year ranking, re-ranked after every batch of the catalogue read as a stream."""
    job = run_year_ranking_stream(spark, folder, scratch_path(spark, "stream_year_ranking"))
    return job.latest().select("rank_label", "release_year", "num")


def topic_tail_job(spark: SparkSession, folder: str) -> DataFrame:
    """The game_feed topic from its earliest offsets as text, each record delivered once."""
    job = TopicTail(spark, scratch_path(spark, "topic_tail_job"), [topics.GAME_FEED_TOPIC])
    job.run(captured_records(spark, folder))
    return job.records()


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every topic archived once, bytes unchanged, in files partitioned by topic."""
    job = TopicArchive(spark, scratch_path(spark, "topic_archive"))
    job.run(captured_records(spark, folder))
    return job.records()


def event_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Security events of the sec_events topic decoded and rendered once each; bad ones quarantined."""
    use_utc(spark)
    job = EventDecodeStream(spark, scratch_path(spark, "event_decode_job"), [topics.SEC_EVENTS_TOPIC])
    job.run(captured_records(spark, folder))
    return job.events()


def live_event_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Security events that arrive from ``LIVE_FROM`` on, decoded and rendered once each; bad ones quarantined."""
    use_utc(spark)
    root = scratch_path(spark, "live_event_decode")
    records = of_topic(topics.messages(spark, folder), topics.SEC_EVENTS_TOPIC)
    capture(records, f"{root}/capture")
    job = EventDecodeStream(spark, root, [topics.SEC_EVENTS_TOPIC])
    job.run(captured_stream(spark, f"{root}/capture", re.escape(topics.SEC_EVENTS_TOPIC), positions_at(records, LIVE_FROM)))
    return job.events().drop("rendered")


def topic_subscribe_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Text records of every topic whose whole name matches the test-topic pattern, each delivered once."""
    root, pattern = scratch_path(spark, "topic_subscribe_pattern"), topics.TEST_TOPIC_PATTERN
    capture(matching_topics(topics.messages(spark, folder), pattern), f"{root}/capture")
    job = TopicTail(spark, root)
    job.run(captured_stream(spark, f"{root}/capture", pattern, "earliest"))
    return job.records()


def _read_group(spark: SparkSession, folder: str, group: str, pattern: str) -> GroupTail:
    """One run of a consumer group over the captured topics that match ``pattern``, from its commits to the end."""
    root = scratch_path(spark, group)
    commits = topics.commits(spark, folder).where(F.col("group_id") == group)
    capture(matching_topics(topics.messages(spark, folder), pattern), f"{root}/capture")
    job = GroupTail(spark, root, pattern, commits)
    job.run(captured_stream(spark, f"{root}/capture", pattern, positions(commits, "committed_offset")))
    return job


def topic_resume_committed(spark: SparkSession, folder: str) -> DataFrame:
    """The tail of game_feed for group tail_readers, resumed from its committed offsets."""
    return _read_group(spark, folder, topics.TAIL_GROUP, re.escape(topics.GAME_FEED_TOPIC)).records()


def topic_group_commit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The positions of group audit_batch before and after one run over all test topics."""
    return _read_group(spark, folder, topics.AUDIT_GROUP, topics.TEST_TOPIC_PATTERN).positions()


def stream_event_type_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Security events per clock hour and type, kept current over the agents' topic until each hour closes."""
    job = EventCountStream(spark, scratch_path(spark, "event_type_counts"), [AGENT_TOPIC], "event_type", HOUR_MS, HOUR_MS)
    job.run(ordered_records(spark, folder, f"{job.folders.root}/landing", table="agent_messages"))
    return job.counts().select("window_end", "event_type", "event_count")


def stream_hot_instances(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 noisiest instances of every sliding hour of the agents' topic, each window ranked once when it closes."""
    root = scratch_path(spark, "hot_instances")
    job = EventLeaderStream(spark, root, [AGENT_TOPIC], "instance_id", HOUR_MS, HOUR_MS // 12, 3)
    job.run(ordered_records(spark, folder, f"{job.folders.root}/landing", table="agent_messages"))
    return job.leaders().select("window_end", "rank", "instance_id", "event_count")


def stream_line_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of timestamped lines, closed by the partitions' punctuated watermarks, late lines dropped."""
    job = LineWindowStream(spark, scratch_path(spark, "stream_line_windows"), [topics.TICK_TOPIC])
    job.run(ordered_records(spark, folder, f"{job.folders.root}/landing"))
    return job.hours().select("window_end", "line_count")


TOPIC_GROUP_COMMIT_JOB_SQL = """
WITH own AS (SELECT topic, "partition", committed_offset AS start_offset FROM consumer_offsets
             WHERE group_id = 'audit_batch' AND regexp_full_match(topic, 'test_([A-Za-z0-9]*)')),
read AS (SELECT m.topic, m."partition", max(m."offset") + 1 AS ends,
                count(DISTINCT CASE WHEN start_offset IS NULL OR m."offset" >= start_offset THEN m."offset" END) AS delivered
         FROM kafka_messages m LEFT JOIN own USING (topic, "partition")
         WHERE regexp_full_match(m.topic, 'test_([A-Za-z0-9]*)') GROUP BY 1, 2)
SELECT topic, "partition", start_offset, coalesce(delivered, 0) AS delivered, greatest(start_offset, ends) AS committed_offset
FROM own FULL JOIN read USING (topic, "partition")
"""

TOPIC_SUBSCRIBE_PATTERN_SQL = f"""
SELECT topic, "partition", "offset", {topics._utf8('value')} AS value FROM kafka_messages
WHERE regexp_full_match(topic, 'test_([A-Za-z0-9]*)')
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

TOPIC_RESUME_COMMITTED_SQL = f"""
SELECT m.topic, m."partition", m."offset", {topics._utf8('m.value')} AS value
FROM kafka_messages m
LEFT JOIN (SELECT * FROM consumer_offsets WHERE group_id = 'tail_readers' AND topic = 'game_feed') c
  ON c."partition" = m."partition"
WHERE m.topic = 'game_feed' AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)
QUALIFY row_number() OVER (PARTITION BY m.topic, m."partition", m."offset") = 1
"""

STREAM_WORD_COUNT_SQL = words.WORD_COUNT_SQL

RUNNING_WORD_COUNT_JOB_SQL = words.RUNNING_WORD_COUNT_SQL

STREAM_YEAR_RANKING_SQL = catalog.YEAR_RANKING_SQL

TOPIC_TAIL_JOB_SQL = f"""
SELECT topic, "partition", "offset", {topics._utf8('value')} AS value FROM kafka_messages
WHERE topic = 'game_feed'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM kafka_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

# Lines with a usable time, less the late ones, per clock hour of their time.
STREAM_LINE_WINDOWS_SQL = f"""
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end, count(*) AS line_count FROM (
  SELECT *, max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM ({topics._TICKS_SQL})
) WHERE event_ms IS NOT NULL
  AND (watermark_ms IS NULL OR (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 > watermark_ms)
GROUP BY 1
"""


# Each behaviour-log row with the largest event time of strictly earlier offsets
# (its arrival watermark), and the 12 sliding-hour window ends of each view.
_ARRIVALS_SQL = """
WITH r AS (SELECT item_id, behavior, log_offset, ts_sec * 1000 AS event_ms FROM user_behavior),
m AS (SELECT *, max(event_ms) OVER (ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
      FROM r),
v AS (SELECT item_id, log_offset, event_ms, w, event_ms - (((event_ms % 300000) + 300000) % 300000) AS s
      FROM m WHERE behavior = 'pv')
SELECT item_id, log_offset, event_ms, w, s + 3600000 - k * 300000 AS window_end FROM v, range(0, 12) t(k)
"""

STREAM_SLIDING_ITEM_COUNTS_SQL = f"""
SELECT item_id, window_end, count(*) AS view_count FROM ({_ARRIVALS_SQL})
WHERE w IS NULL OR window_end > w GROUP BY item_id, window_end
"""

STREAM_ITEM_RANKING_JOB_SQL = """
SELECT row_number() OVER (ORDER BY view_count DESC, item_id) - 1 AS rank, item_id, view_count
FROM (SELECT item_id, count(*) AS view_count FROM user_behavior WHERE behavior = 'pv' GROUP BY 1)
"""

STREAM_ITEM_CONVERSION_SQL = behavior.ITEM_CONVERSION_SQL

STREAM_HOT_ITEMS_SQL = f"""
SELECT window_end, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) - 1 AS rank
  FROM ({STREAM_SLIDING_ITEM_COUNTS_SQL})
) WHERE rank < 3
"""

LATE_VIEW_ROWS_SQL = f"""
SELECT log_offset, any_value(item_id) AS item_id, any_value(event_ms) AS event_ms, any_value(w) AS watermark_ms,
       CAST(count(DISTINCT window_end) FILTER (WHERE window_end <= w) AS INTEGER) AS missed_windows
FROM ({_ARRIVALS_SQL}) GROUP BY log_offset HAVING count(*) FILTER (WHERE window_end <= w) > 0
"""

LINE_ARCHIVE_JOB_SQL = "SELECT line_id, recv_time, source, value FROM text_lines"
