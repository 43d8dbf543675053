"""Writes into existing tables: positional appends and repeatable per-load replacement."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bind_by_position(df: DataFrame, target_columns: Sequence[str], target_types: Sequence[str] | None = None) -> DataFrame:
    """Rename ``df``'s columns to the target's by position; target columns past the end become null.

    This is how a positional ``INSERT ... VALUES (?, ?, ?)`` binds values, whatever
    the source columns are called.
    """
    if len(df.columns) > len(target_columns):
        raise ValueError(f"{len(df.columns)} columns do not fit a {len(target_columns)}-column table")
    cols = [F.col(src).alias(dst) for src, dst in zip(df.columns, target_columns)]
    for i in range(len(df.columns), len(target_columns)):
        kind = target_types[i] if target_types else "string"
        cols.append(F.lit(None).cast(kind).alias(target_columns[i]))
    return df.select(*cols)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append rows to an existing catalog table, columns bound by position; the table is never recreated."""
    spark = df.sparkSession
    target = spark.table(table).schema
    bound = bind_by_position(df, target.fieldNames(), [f.dataType.simpleString() for f in target.fields])
    bound.write.insertInto(table, overwrite=False)


def create_table_at(spark: SparkSession, table: str, path: str, content: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Write ``content`` to ``path`` and register it as an external Parquet table ``table``."""
    writer = content.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.catalog.createTable(table, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")


def replace_load(df: DataFrame, path: str, load_col: str, load_id: int) -> None:
    """Replace the rows of one load in a Parquet folder partitioned by ``load_col``.

    Only that load's partition is overwritten; rows of every other load, and
    rows without a load id, stay as they are. Running it again with the same
    rows leaves the same content, and an empty load clears its old rows.
    """
    df.drop(load_col).write.mode("overwrite").parquet(f"{path}/{load_col}={load_id}")


def replace_keys(df: DataFrame, keys: DataFrame, path: str, key: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` so that it takes the place of all earlier rows with the same ``keys``.

    ``keys`` holds every value of column ``key`` that this load covers (such as
    the files it read), also those that give no rows. Rows carry the id of the
    load, and once they are written the load is entered for each key;
    :func:`current_rows` reads the latest load of every key. A load that breaks
    off is never entered, so it changes nothing.
    """
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = df.withColumn("load_id", F.lit(load))
    rows.write.mode("append").partitionBy(*partition_by).parquet(f"{path}/rows")
    keys.select(key).distinct().withColumn("load_id", F.lit(load)).write.mode("append").parquet(f"{path}/loads")


def current_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows that :func:`replace_keys` wrote below ``path``, each key as of its latest load."""
    latest = spark.read.parquet(f"{path}/loads").groupBy(key).agg(F.max("load_id").alias("load_id"))
    return spark.read.parquet(f"{path}/rows").join(latest, [key, "load_id"], "left_semi").drop("load_id")


def compact(spark: SparkSession, path: str, target: str, key: str, partition_by: Sequence[str] = ()) -> None:
    """Write what :func:`current_rows` reads from ``path`` as a single load of the new table ``target``.

    Replaced rows stay in ``path`` and every read scans them. The new table holds none and
    takes further loads, so readers and writers can move over to it; ``path`` is left as it
    is. Loads that are written to ``path`` meanwhile may be missing.
    """
    keys = spark.read.parquet(f"{path}/loads")
    rows = current_rows(spark, path, key)
    if partition_by:
        rows = rows.repartition(*partition_by, F.pmod(F.xxhash64(key), F.lit(64)))
    replace_keys(rows, keys, target, key, partition_by)
