"""Queries over the game catalogue: release years, their ranking, reports, SQL view, writes.

The ranking counts every catalogue row with a usable release date per year,
the year being the date's first four characters. All rows share one event time,
so the whole catalogue is a single one-hour window ending at 1970-01-01 01:00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.reports import YEAR_LINE, frame, ranked_lines
from tidemark.functions.text import usable_release_date, year_prefix
from tidemark.operators.ranking import labelled, small_rank
from tidemark.schemas import CATALOG_FIELDS, RANKED_YEAR_VIEW_COLUMNS
from tidemark.session import path_exists, scratch_path
from tidemark.sinks import jdbc as jdbc_sink
from tidemark.sinks.tables import append_by_position, create_table_at, current_rows, replace_keys, replace_load
from tidemark.sources.csv_lines import catalog_checked, catalog_rows, rejects
from tidemark.sources.tables import read_table

# The single window every catalogue row falls in, as the report shows it.
CATALOG_WINDOW_END_TEXT = "1970-01-01 01:00:00.0"
RANKING_VIEW = "tableName"


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_catalog")


def release_years_of(rows: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Rows with a usable release date, with ``release_year`` = its first four characters."""
    return rows.where(usable_release_date(F.col(date_col))).withColumn("release_year", year_prefix(F.col(date_col)))


def count_years(rows: DataFrame, date_col: str = "release_date") -> DataFrame:
    return release_years_of(rows, date_col).groupBy("release_year").agg(F.count(F.lit(1)).alias("num"))


def rank_years(year_counts: DataFrame) -> DataFrame:
    """``rank_label, release_year, num`` for every year: count descending, then year by code point.

    The input holds one row per distinct year (a small table), so one ordered
    window over it is cheap.
    """
    ranked = labelled(small_rank(year_counts, [F.desc("num"), F.asc("release_year")]))
    return ranked.select("rank_label", "release_year", "num", "rank")


def year_report(ranked: DataFrame) -> DataFrame:
    """One report row holding every rank, in the leaderboard frame."""
    entries = F.collect_list(F.struct("rank", "release_year", "num"))

    def line(e):
        return F.format_string(YEAR_LINE, e["rank"], e["release_year"], e["num"])

    return ranked.agg(frame(F.lit(CATALOG_WINDOW_END_TEXT), ranked_lines(entries, line)).alias("report"))


def register_ranking_view(spark: SparkSession, ranked: DataFrame, view: str = RANKING_VIEW) -> DataFrame:
    """Register (label, year, count) rows as ``view`` with columns No, Year, num, and query it with SQL."""
    ranked.select("rank_label", "release_year", "num").toDF(*RANKED_YEAR_VIEW_COLUMNS).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with a usable release date, reduced to id and year."""
    return release_years_of(catalog(spark, folder)).select("id", "release_year")


def year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows per release year."""
    return count_years(catalog(spark, folder)).select("release_year", "num")


def year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every release year ranked by its number of catalogue rows, labelled No0, No1, ..."""
    return rank_years(count_years(catalog(spark, folder))).drop("rank")


def year_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year ranking as one text report."""
    return year_report(rank_years(count_years(catalog(spark, folder))))


def year_ranking_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year ranking exposed as view ``tableName`` (No, Year, num) and read back with SQL."""
    return register_ranking_view(spark, rank_years(count_years(catalog(spark, folder))))


def latest_rows(rows: DataFrame, key: str = "id", version_col: str = "etl_time") -> DataFrame:
    """One row per key: a whole row with the greatest version (text comparison).

    ``max_by`` over a struct aggregates partially on the map side, so a key
    repeated in many loads never gathers its rows in one place.
    """
    cols = [c for c in rows.columns]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_row"))
    return picked.select("_row.*")


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "id", version_col: str = "etl_time") -> DataFrame:
    """The current catalogue after merging a new load: per key, the newer version wins."""
    return latest_rows(current.unionByName(incoming), key, version_col)


def merge_into_catalog(incoming: DataFrame, path: str) -> None:
    """Merge loaded rows into the current catalogue at ``path``, which the first load creates.

    Only ids that the load holds are written again; :func:`current_rows` reads the table.
    """
    spark, ids = incoming.sparkSession, incoming.select("id").distinct()
    current = spark.createDataFrame([], incoming.schema)
    if path_exists(spark, path):
        current = current_rows(spark, path, "id").join(ids, "id", "left_semi").select(*incoming.columns)
    replace_keys(merge_latest(current, incoming), ids, path, "id")


def catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue: earlier loads, then those of the newest day merged into them."""
    rows = catalog(spark, folder).select(*CATALOG_FIELDS)
    target = scratch_path(spark, "catalog_current")
    newest = rows.agg(F.max(F.substring("etl_time", 1, 10))).first()[0]
    is_new = F.substring("etl_time", 1, 10) == newest
    merge_into_catalog(rows.where(~is_new), target)
    merge_into_catalog(rows.where(is_new), target)
    return current_rows(spark, target, "id").select(*CATALOG_FIELDS)


def catalog_versions(rows: DataFrame) -> DataFrame:
    """Every version of each game, with the loads from which and until which it was current.

    A version is one set of details over a longest run of neighbouring loads of
    its id. ``valid_to`` is the id's next load after the run, null while current.
    """
    details = [c for c in CATALOG_FIELDS if c not in ("id", "etl_time")]
    of_id = Window.partitionBy("id").orderBy("etl_time")
    loads = rows.select("id", "etl_time").distinct().select(
        "id", "etl_time", F.row_number().over(of_id).alias("load"), F.lead("etl_time").over(of_id).alias("next_load")
    )
    held = rows.select("id", *details, "etl_time").distinct().join(loads, ["id", "etl_time"])
    run = F.col("load") - F.row_number().over(Window.partitionBy("id", *details).orderBy("load"))
    return held.withColumn("run", run).groupBy("id", *details, "run").agg(
        F.min("etl_time").alias("valid_from"), F.max_by("next_load", "load").alias("valid_to")
    ).drop("run")


def catalog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue history, written as a table; the same loads always give the same history."""
    path = scratch_path(spark, "catalog_history")
    catalog_versions(catalog(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _target_copy(spark: SparkSession, folder: str, name: str, partition_by=()) -> tuple[str, str]:
    """A scratch copy of the ranking table that a run may write into: (table name, path)."""
    path = scratch_path(spark, name)
    table = f"{name}_{path.rsplit('-', 1)[1]}"
    target = read_table(spark, folder, "year_rank_target").select("rank_label", "release_year", "num", "batch_id")
    create_table_at(spark, table, path, target, partition_by)
    return table, path


def year_ranking_append(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking table after one positional append of the release-year ranking."""
    table, _ = _target_copy(spark, folder, "year_rank_append")
    ranked = rank_years(count_years(catalog(spark, folder))).select("rank_label", "release_year", "num")
    append_by_position(ranked.toDF(*RANKED_YEAR_VIEW_COLUMNS), table)
    return spark.table(table)


UPSERT_LOAD = 103


def year_ranking_upsert(spark: SparkSession, folder: str, load_id: int = UPSERT_LOAD) -> DataFrame:
    """The ranking table after replacing load ``load_id``'s rows with the current ranking."""
    path = scratch_path(spark, "year_rank_upsert")
    target = read_table(spark, folder, "year_rank_target").select("rank_label", "release_year", "num", "batch_id")
    target.write.partitionBy("batch_id").parquet(path)
    ranked = rank_years(count_years(catalog(spark, folder))).select("rank_label", "release_year", "num")
    replace_load(ranked, path, "batch_id", load_id)
    return spark.read.parquet(path).select("rank_label", "release_year", "num", F.col("batch_id").cast("bigint"))


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_csv").select("file_name", "line_no", "value")


def catalog_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue dump lines that do not split into exactly eight fields."""
    return rejects(catalog_checked(catalog_lines(spark, folder))).drop("reason")


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid catalogue dump lines bound by position to the all-text schema."""
    return catalog_rows(catalog_checked(catalog_lines(spark, folder)))


# Limits of the ranking table's columns, as the database enforces them.
RANKING_LIMITS = {"rank_label": 4}


def year_ranking_rejects(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranking rows into those the ranking table accepts and those it would refuse."""
    reason = jdbc_sink.constraint_violations(
        ranked, max_chars=RANKING_LIMITS, not_null=["rank_label", "release_year", "num"], bmp_only=["release_year"]
    )
    return jdbc_sink.split_insertable(ranked, reason)


def jdbc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking rows (from the catalogue dump lines) that the ranking table would refuse, with why."""
    ranked = rank_years(count_years(catalog_ingest(spark, folder))).select("rank_label", "release_year", "num")
    _, refused = year_ranking_rejects(ranked)
    return refused


# DuckDB statements of what the queries above return.
CATALOG_HISTORY_JOB_SQL = """
WITH loads AS (
  SELECT id, etl_time, row_number() OVER w AS load, lead(etl_time) OVER w AS next_load
  FROM (SELECT DISTINCT id, etl_time FROM game_catalog) WINDOW w AS (PARTITION BY id ORDER BY etl_time)
), held AS (
  SELECT r.*, l.load, l.next_load,
         l.load - row_number() OVER (PARTITION BY id, name, price, comment, link, release_date, os ORDER BY l.load) AS run
  FROM (SELECT DISTINCT id, name, price, comment, link, release_date, os, etl_time FROM game_catalog) r
  JOIN loads l USING (id, etl_time)
)
SELECT id, name, price, comment, link, release_date, os, min(etl_time) AS valid_from,
       CASE WHEN count(*) = count(next_load) THEN max(next_load) END AS valid_to
FROM held GROUP BY id, name, price, comment, link, release_date, os, run
"""

_KEPT_SQL = """
SELECT *, substr(release_date, 1, 4) AS release_year FROM game_catalog
WHERE release_date IS NOT NULL AND release_date <> 'unknown' AND length(release_date) >= 4
"""

RELEASE_YEARS_SQL = f"SELECT id, release_year FROM ({_KEPT_SQL})"

YEAR_COUNTS_SQL = f"SELECT release_year, count(*) AS num FROM ({_KEPT_SQL}) GROUP BY 1"

YEAR_RANKING_SQL = f"""
SELECT 'No' || (row_number() OVER (ORDER BY num DESC, release_year) - 1) AS rank_label, release_year, num
FROM ({YEAR_COUNTS_SQL})
"""

YEAR_RANKING_SQL_SQL = f"SELECT rank_label AS No, release_year AS Year, num FROM ({YEAR_RANKING_SQL})"

YEAR_RANKING_REPORT_SQL = f"""
SELECT repeat('=', 36) || chr(10) || '时间: 1970-01-01 01:00:00.0' || chr(10) ||
       string_agg('No' || (rnk - 1) || ':  时间=' || release_year || '  游戏数=' || num || chr(10), '' ORDER BY rnk) ||
       repeat('=', 36) || chr(10) || chr(10) AS report
FROM (SELECT *, row_number() OVER (ORDER BY num DESC, release_year) AS rnk FROM ({YEAR_COUNTS_SQL}))
"""

YEAR_RANKING_APPEND_SQL = f"""
SELECT rank_label, release_year, num, batch_id FROM year_rank_target
UNION ALL
SELECT rank_label, release_year, num, NULL::BIGINT FROM ({YEAR_RANKING_SQL})
"""

YEAR_RANKING_UPSERT_SQL = f"""
SELECT rank_label, release_year, num, batch_id FROM year_rank_target WHERE batch_id IS NULL OR batch_id <> 103
UNION ALL
SELECT rank_label, release_year, num, 103::BIGINT FROM ({YEAR_RANKING_SQL})
"""

CATALOG_CSV_REJECTS_SQL = """
SELECT file_name, line_no, value, len(string_split(value, ','))::INT AS field_count
FROM catalog_csv WHERE len(string_split(value, ',')) <> 8
"""
