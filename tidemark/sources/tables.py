"""Reading the workload's tables from a folder of Parquet files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import apply_conventions

#: Rows that one batch of a replayed table holds, about.
ROWS_PER_BATCH = 5_000_000
#: Rows of a replayed file, about. One task writes each file, so large batches have several.
ROWS_PER_FILE = 1_000_000
#: Bytes of a replayed file that one task reads, about. A small batch is a single file, so several tasks have to share it.
READ_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (filters and projections push into the scan)."""
    apply_conventions(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows of a scan that yields fewer splits than the session has cores.

    A table stored as a few large, unsplittable files (one Parquet row group,
    a gzip file) is read by one task per file. That is harmless for JVM-side
    steps, which are fast enough that a shuffle costs more than it saves, but a
    Python step before the first shuffle (``mapInPandas``) would then run on
    those few cores; callers spread its input first. A table of many files,
    the usual case at scale, is left as it is and pays no shuffle. Filters and
    column pruning still reach the scan beneath the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` read as a stream of the files that land there.

    A file stream watches a folder or a glob, so the table is named through a
    one-match glob; it then works for a single-file table and for a folder of
    part files alike. The schema is taken from the table's own Parquet footer
    (declared by its writer, never guessed from values). ``files_per_batch``
    caps each micro-batch, which also bounds a restart's replay.
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def ordered_stream(df: DataFrame, order_col: str, landing: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """``df`` as a stream that arrives in the order of ``order_col``, about ``rows_per_batch`` rows in a batch.

    The rows are cut into ranges of ``order_col``, so rows with equal values stay
    together and rows without one come first. All ranges are written at once, each
    as one file in the new folder ``landing``. A file stream takes files by their
    time, so they are given times in order, and its batches, of one or more files,
    keep that order.
    """
    files_per_batch = max(1, rows_per_batch // ROWS_PER_FILE)
    pieces = max(1, -(-df.count() * files_per_batch // rows_per_batch))
    ranges = df.repartitionByRange(pieces, order_col) if pieces > 1 else df.coalesce(1)
    ranges.write.option("parquet.block.size", READ_BYTES).parquet(landing)
    spark = df.sparkSession
    files = _date_in_order(spark, landing)
    if files:  # a store that keeps its own times: the ranges are copied one after another
        landing = f"{landing}-in-order"
        for file in files:
            spark.read.schema(df.schema).parquet(file).coalesce(1).write.mode("append").option("parquet.block.size", READ_BYTES).parquet(landing)
    return folder_stream(spark, landing, df.schema, files_per_batch)


def _date_in_order(spark: SparkSession, folder: str) -> list[str]:
    """Give the part files in ``folder`` times in the order of their numbers; returns them all if the store refuses."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [status.getPath() for status in store.listStatus(path) if status.getPath().getName().startswith("part-")]
    parts.sort(key=lambda part: int(part.getName().split("-")[1]))
    first = int(time.time()) * 1000
    times = [first + 1000 * i for i in range(len(parts))]
    for part, at in zip(parts, times):
        store.setTimes(part, at, -1)
    kept = [store.getFileStatus(part).getModificationTime() for part in parts] == times
    return [] if kept or len(parts) < 2 else [part.toString() for part in parts]


def folder_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in folder ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
