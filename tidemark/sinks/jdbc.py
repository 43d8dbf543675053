"""JDBC targets: positional appends, constraint quarantine and repeatable per-load writes.

Credentials always come from the caller, as ``properties`` (``user``,
``password``, ``driver``). Database errors propagate and fail the job: rows that
the target's constraints would refuse are split off *before* writing, so no row
is silently lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.tables import bind_by_position


def target_columns(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> list[str]:
    """Column names of an existing JDBC table, in table order (reads no rows)."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=dict(properties))
    return probe.columns


def append_by_position(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 1000, writers: int | None = None
) -> None:
    """Append ``df`` to an existing JDBC table, values bound to its columns by position.

    Rows go in batches of ``batch_size`` per round trip from ``writers`` tasks;
    the table is never created or truncated.
    """
    cols = target_columns(df.sparkSession, url, table, properties)
    bound = bind_by_position(df, cols)
    if writers:
        bound = bound.repartition(writers)
    (
        bound.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**properties)
        .mode("append")
        .save()
    )


def delete_load(spark: SparkSession, url: str, table: str, load_col: str, load_id: int, properties: Mapping[str, str]) -> int:
    """Delete one load's rows from a JDBC table with a single statement; returns the row count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {load_col} = ?")
        stmt.setLong(1, int(load_id))
        return stmt.executeUpdate()
    finally:
        conn.close()


def replace_load(
    df: DataFrame, url: str, table: str, load_col: str, load_id: int, properties: Mapping[str, str]
) -> None:
    """Repeatable write: delete the table's rows of ``load_id``, then append ``df`` tagged with it."""
    delete_load(df.sparkSession, url, table, load_col, load_id, properties)
    append_by_position(df.withColumn(load_col, F.lit(load_id).cast("bigint")), url, table, properties)


def constraint_violations(
    df: DataFrame, max_chars: Mapping[str, int] | None = None, not_null: Sequence[str] = (), bmp_only: Sequence[str] = ()
) -> Column:
    """Why a row would be refused by the target (null when it would be accepted).

    ``max_chars`` are VARCHAR limits in characters, ``not_null`` columns must be
    filled, and ``bmp_only`` columns must avoid 4-byte UTF-8 characters (which
    3-byte character sets refuse).
    """
    checks: list[tuple[Column, str]] = []
    for c in not_null:
        checks.append((F.col(c).isNull(), f"{c} is null"))
    for c, n in (max_chars or {}).items():
        checks.append((F.length(F.col(c)) > n, f"{c} longer than {n}"))
    for c in bmp_only:
        checks.append((F.col(c).rlike("[\\x{10000}-\\x{10FFFF}]"), f"{c} outside the basic plane"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return reason


def split_insertable(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(rows to insert, rejected rows with a ``reason`` column)."""
    staged = df.withColumn("reason", reason)
    return staged.where(F.col("reason").isNull()).drop("reason"), staged.where(F.col("reason").isNotNull())
