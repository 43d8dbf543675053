"""How users move through the shop: their visits, whether they come back, and what they view next.

All three follow the event time of the behaviour log (``user_behavior``), so late rows
count where they belong, and repeated rows of an action count once. A user may hold any
share of the log: rows are summed by user and day, or cut into stretches of time or pieces
of bounded size before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.times import floor_to, seconds_to_ms
from tidemark.operators.ranking import PIECE_ROWS, piece_count, range_pieces, top_n
from tidemark.plans.behavior import TOP, VIEW, behavior_log
from tidemark.session import materialize

#: Seconds without any action that a visit survives.
PAUSE = 1800
#: Pauses that a stretch of a user's log lasts. Only visits near its ends have to be shuffled again.
STRETCH = 24
#: Actions that one task cuts into visits, about.
TASK_ROWS = 400_000
DAY = 86_400


def _visit_starts(order: WindowSpec, first: str, last: str, pause: int) -> Column:
    """For rows in ``order``, where the visit of each begins."""
    begins = F.coalesce(F.col(first) - F.lag(last).over(order) > pause, F.lit(True))
    return F.when(begins, F.col(first))


def sessions(log: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Each user's visits: longest runs of actions of which none comes more than ``pause`` seconds after the one before.

    The log is shuffled once, by user and stretch of ``STRETCH`` pauses. Visits that keep away from
    the ends of their stretch are complete there. The few others keep a row for each item, and
    are joined across stretches.
    """
    length = STRETCH * pause
    actions = log.select("user_id", floor_to(F.col("ts_sec"), length).alias("stretch"), "item_id", "behavior", "ts_sec", "log_offset")
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, piece_count(log, TASK_ROWS))
    actions = actions.repartition(tasks, "user_id", "stretch").distinct()
    part = ["user_id", "stretch"]
    order = Window.partitionBy(*part).orderBy("ts_sec")
    actions = actions.withColumn("begins", _visit_starts(order, "ts_sec", "ts_sec", pause))
    actions = actions.withColumn("start", F.last("begins", ignorenulls=True).over(order))
    by_item = actions.groupBy(*part, "start", "item_id").agg(
        F.max("ts_sec").alias("end"), F.count("*").alias("actions"),
        F.count_if(F.col("behavior") == VIEW).alias("views"), F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    last = F.max("end").over(Window.partitionBy(*part, "start"))
    open_ended = (F.col("start") - F.col("stretch") <= pause) | (F.col("stretch") + length - last <= pause)
    by_item = by_item.withColumn("open_ended", open_ended)
    totals = [F.max("end").alias("end"), *[F.sum(name).alias(name) for name in ("actions", "views", "purchases")]]
    kept = by_item.groupBy(*part, "start", "open_ended", F.when(F.col("open_ended"), F.col("item_id")).alias("item_id"))
    visits = materialize(kept.agg(*totals, F.count("*").alias("items")).drop("stretch"), "visits")

    cut = visits.where("open_ended")
    parts = cut.groupBy("user_id", "start").agg(*totals)
    order = Window.partitionBy("user_id").orderBy("start")
    parts = parts.withColumn("begins", _visit_starts(order, "start", "end", pause))
    parts = parts.withColumn("visit", F.last("begins", ignorenulls=True).over(order))
    items = cut.join(parts.select("user_id", "start", "visit"), ["user_id", "start"]).select("user_id", "visit", "item_id").distinct()
    items = items.groupBy("user_id", "visit").agg(F.count("*").alias("items"))
    joined = parts.groupBy("user_id", "visit").agg(*totals).join(items, ["user_id", "visit"]).withColumnRenamed("visit", "start")
    columns = ["user_id", "start", "end", "actions", "views", "purchases", "items"]
    return visits.where("not open_ended").select(*columns).union(joined.select(*columns)).select(
        "user_id", seconds_to_ms(F.col("start")).alias("session_start"), seconds_to_ms(F.col("end")).alias("session_end"),
        "actions", "views", "purchases", "items",
    )


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits with their length, actions, views, purchases and different items, written as a table."""
    return materialize(sessions(behavior_log(spark, folder)), "user_sessions")


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on each day, how many were active on that day and on each later one."""
    days = behavior_log(spark, folder).select("user_id", floor_to(F.col("ts_sec"), DAY).alias("day")).distinct()
    days = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    since = ((F.col("day") - F.col("first")) / DAY).cast("int")
    return days.groupBy(seconds_to_ms(F.col("first")).alias("first_day_start"), since.alias("days_since")).agg(
        F.count("*").alias("users")
    )


def next_views(log: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """(item_id, next_item_id) for each view and the same user's next one, by time and then log offset.

    Views are cut into time ranges of about ``piece_rows`` rows. Within a range they are
    put in order; between ranges a user's last item is followed by the first of the next.
    """
    seen = log.where(F.col("behavior") == VIEW).select("user_id", "item_id", "ts_sec", "log_offset").distinct()
    seen = materialize(seen, "views")
    cut = range_pieces(seen, "ts_sec", piece_count(seen, piece_rows), "piece")
    place = F.struct("ts_sec", "log_offset")
    within = cut.select("item_id", F.lead("item_id").over(Window.partitionBy("user_id", "piece").orderBy(place)).alias("next_item_id"))
    ends = cut.groupBy("user_id", "piece").agg(F.min_by("item_id", place).alias("head"), F.max_by("item_id", place).alias("item_id"))
    between = ends.select("item_id", F.lead("head").over(Window.partitionBy("user_id").orderBy("piece")).alias("next_item_id"))
    return within.union(between).where("next_item_id is not null")


def next_viewed_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each item, the 3 other items that users most often view right after it."""
    pairs = next_views(behavior_log(spark, folder)).where("item_id <> next_item_id")
    counts = pairs.groupBy("item_id", "next_item_id").agg(F.count("*").alias("times"))
    ranked = top_n(counts, ["item_id"], [F.desc("times"), F.asc("next_item_id")], TOP)
    return ranked.select("item_id", "rank", "next_item_id", "times")


# DuckDB statements of what the queries above return.
USER_SESSIONS_JOB_SQL = """
WITH actions AS (SELECT DISTINCT user_id, item_id, behavior, ts_sec, log_offset FROM user_behavior),
marked AS (
  SELECT *, coalesce(ts_sec - lag(ts_sec) OVER (PARTITION BY user_id ORDER BY ts_sec, log_offset) > 1800, true) AS starts
  FROM actions
), numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY user_id ORDER BY ts_sec, log_offset ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts_sec) * 1000 AS session_start, max(ts_sec) * 1000 AS session_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, visit
"""

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, floor(ts_sec / 86400)::BIGINT AS d FROM user_behavior),
since AS (SELECT user_id, d, min(d) OVER (PARTITION BY user_id) AS first FROM days)
SELECT first * 86400000 AS first_day_start, (d - first)::INT AS days_since, count(*) AS users FROM since GROUP BY 1, 2
"""

NEXT_VIEWED_ITEMS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, item_id, ts_sec, log_offset FROM user_behavior WHERE behavior = 'pv'),
pairs AS (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts_sec, log_offset) AS next_item_id FROM seen)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id) - 1 AS rank,
       next_item_id, count(*) AS times
FROM pairs WHERE next_item_id <> item_id GROUP BY item_id, next_item_id QUALIFY rank < 3
"""
