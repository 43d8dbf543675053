"""Queries over the line feed (``text_lines``): tokens, word counts, running totals, top words.

Lines split on the single space character the way Java's ``split(" ")`` does
(see :mod:`tidemark.functions.tokens`); arrival order is ``line_id`` then the
token's position in its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tokens import space_tokens
from tidemark.operators.ranking import top_n
from tidemark.operators.running import running_aggregate
from tidemark.operators.sketches import frequent_items
from tidemark.sources.tables import read_table, spread

HOUR_MICROS = 3_600_000_000
BATCH_MICROS = 5_000_000
TOP = 3
PHI = 0.001
EPS = 0.0001


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokens_of(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based, int) and ``token``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col("value"))).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def time_bucket_end(ts: Column, step_micros: int) -> Column:
    """End of the epoch-aligned interval of ``step_micros`` containing timestamp ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)) + F.lit(step_micros))


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_totals(tokens: DataFrame) -> DataFrame:
    """Each token occurrence with the number of occurrences of its word so far, itself included."""
    words = tokens.withColumnRenamed("token", "word")
    return running_aggregate(words, ["word"], ["line_id", "position"], "total", how="count")


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokens_of(line_feed(spark, folder)).select("line_id", "position", "token")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every word over the whole feed."""
    return count_words(tokens_of(line_feed(spark, folder)))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each word after every occurrence, in arrival order."""
    return running_totals(tokens_of(line_feed(spark, folder))).select("line_id", "position", "word", "total")


def running_word_count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals as an update-mode stream emits them, with 5-second micro-batches by receive time."""
    toks = tokens_of(line_feed(spark, folder), ("recv_time",))
    per_batch = (
        toks.withColumn("batch_end", time_bucket_end(F.col("recv_time"), BATCH_MICROS))
        .groupBy("batch_end", F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("in_batch"))
        .withColumn("_batch_us", F.unix_micros("batch_end"))
    )
    totals = running_aggregate(per_batch, ["word"], ["_batch_us"], "total", how="sum", value_col="in_batch")
    return totals.select("batch_end", "word", "total")


def hourly_counts(lines: DataFrame) -> DataFrame:
    toks = tokens_of(lines, ("recv_time",))
    return toks.groupBy(time_bucket_end(F.col("recv_time"), HOUR_MICROS).alias("window_end"), F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count")
    )


def hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per clock hour of receipt."""
    return hourly_counts(line_feed(spark, folder)).select("window_end", "word", "count")


def hourly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 most frequent words of each clock hour."""
    ranked = top_n(hourly_counts(line_feed(spark, folder)), ["window_end"], [F.desc("count"), F.asc("word")], TOP)
    return ranked.select("window_end", "rank", "word", "count")


def approx_word_frequencies(spark: SparkSession, folder: str, phi: float = PHI, eps: float = EPS) -> DataFrame:
    """Words with at least ``phi`` of all tokens, found with bounded memory; estimates err by under ``eps * N``.

    A word is reported when its estimate reaches ``(phi - eps) * N``: since an
    estimate is never above the true count and at most ``eps * N`` below it,
    every word of frequency ``phi`` is reported and none below ``phi - eps``.
    """
    sketch = frequent_items(tokens_of(spread(line_feed(spark, folder))), [], "token", eps)
    return sketch.where(F.col("est_count") >= (phi - eps) * F.col("group_rows")).select(
        F.col("token").alias("word"), "est_count"
    )


# DuckDB statements of what the queries above return. DuckDB's split keeps
# trailing empty strings, so trailing spaces are cut first; a line of only
# spaces gives no token and the empty line gives one.
_TOKENS_SQL = """
SELECT line_id, recv_time, (pos - 1)::INT AS position, toks[pos] AS token
FROM (
  SELECT line_id, recv_time,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""

WORD_TOKENS_SQL = f"SELECT line_id, position, token FROM ({_TOKENS_SQL})"

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY 1"

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS total
FROM ({_TOKENS_SQL})
"""

_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, recv_time) + INTERVAL 1 HOUR AS window_end, token AS word, count(*) AS count
FROM ({_TOKENS_SQL}) GROUP BY ALL
"""

HOURLY_WORD_COUNTS_SQL = _HOURLY_SQL

HOURLY_TOP_WORDS_SQL = f"""
SELECT window_end, rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word) - 1 AS rank FROM ({_HOURLY_SQL})
) WHERE rank < 3
"""

RUNNING_WORD_COUNT_BATCHES_SQL = f"""
SELECT batch_end, word, sum(n) OVER (PARTITION BY word ORDER BY batch_end ROWS UNBOUNDED PRECEDING) AS total
FROM (
  SELECT time_bucket(INTERVAL 5 SECOND, recv_time) + INTERVAL 5 SECOND AS batch_end, token AS word, count(*) AS n
  FROM ({_TOKENS_SQL}) GROUP BY ALL
)
"""
