"""Session helpers: the UTC clock and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.events import allow_repeated_keys


def use_utc(spark: SparkSession) -> None:
    """Render and bucket timestamps in UTC, whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_conventions(spark: SparkSession) -> None:
    """The session settings every query relies on.

    Times are bucketed and rendered in UTC, and JSON objects may repeat a key
    with the last value winning, as the event codec does.
    """
    use_utc(spark)
    allow_repeated_keys(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Scratch tables, stream checkpoints and replays live below it so that any
    executor can read them back after a failure.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``.

    It is deleted when the application ends; results that must outlive it are
    written elsewhere.
    """
    run = uuid.uuid4().hex[:12]
    parent = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/tidemark/{run}")
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(parent)
    files.deleteOnExit(parent)
    return f"{parent.toString()}/{name}-{run}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` computed once, written as a table below the checkpoint root and read back.

    For an intermediate that several branches of a plan read: each branch then
    scans the table instead of recomputing ``df`` (a plain ``checkpoint`` would
    compute it twice, once to count and once to write). Reading it back also
    cuts the lineage, so a lost executor never forces the work to be redone.

    Rows of several megabytes need ``rows_per_file``: a task holds hundreds of
    rows of a file at once when it writes it, and thousands when it reads it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
