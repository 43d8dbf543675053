"""Running a stream as micro-batches with exactly-once outputs.

Spark's ``foreachBatch`` hands every micro-batch to a function together with
its batch id, and replays a batch with the same id after a failure. The jobs in
this package keep totals, delivered offsets and open windows in Spark's own
state. What they write themselves lies in one ``batch_id=<n>`` folder per batch:

* *outputs* are overwritten as a whole when their batch is replayed;
* *published* tables are read by a second stream while the first one goes on.
  Their folders appear complete, by a rename, and are never written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.session import path_exists

BatchHandler = Callable[[DataFrame, int], None]


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch_id", IntegerType())])


def use_keyed_state(spark: SparkSession) -> None:
    """Keep streams' state in RocksDB, on the workers' disks, as keyed state and timers need it.

    It may then be larger than the workers' memory, and a batch saves only what it changed.
    """
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting the rows of the state would look up each row once more.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


class BatchFolders:
    """The tables and checkpoints of one streaming job, below ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def write_output(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.output(name)}/batch_id={batch_id}")

    def read_output(self, name: str, schema: StructType) -> DataFrame:
        """Every batch's rows of output ``name``, with their ``batch_id``; empty before any batch."""
        path = self.output(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _with_batch(schema))
        return self.spark.read.schema(_with_batch(schema)).option("basePath", path).parquet(path)

    def read_before(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """What the batch before ``batch_id`` wrote to output ``name``; empty for the first."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.output(name)}/batch_id={batch_id - 1}")

    def publish(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rows of ``name`` for a second stream, unless an earlier attempt already has."""
        target = f"{self.output(name)}/batch_id={batch_id}"
        if path_exists(self.spark, target):
            return
        written = f"{self.root}/unpublished/{name}-{batch_id}-{uuid.uuid4().hex}"
        df.write.parquet(written)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        store = path(target).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        self.make_output(name)
        if not store.rename(path(written), path(target)):
            raise RuntimeError(f"{written} could not be renamed to {target}")

    def make_output(self, name: str) -> None:
        """Make sure that the folder of ``name`` exists, as a stream that reads it needs."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.output(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def published(self, name: str, schema: StructType) -> DataFrame:
        """The published rows of ``name`` as a stream, with the ``batch_id`` of the batch that wrote them.

        It has no limit of files, which could cut what one batch has published.
        """
        return self.spark.readStream.schema(_with_batch(schema)).parquet(self.output(name))

    def open_state(self, checkpoint: str, variable: str | None = None) -> DataFrame | None:
        """What a stopped stream holds in its state, as ``key`` and ``value``; none if it never had any."""
        if not path_exists(self.spark, f"{checkpoint}/state"):
            return None
        reader = self.spark.read.format("statestore")
        return (reader.option("stateVarName", variable) if variable else reader).load(checkpoint)


def run_available(stream: DataFrame, handler: BatchHandler, checkpoint: str, mode: str = "append") -> None:
    """Process everything the source holds now, in as many micro-batches as its limits give, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler).outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_continuously(stream: DataFrame, handler: BatchHandler, checkpoint: str, every: str = "5 seconds", mode: str = "append"):
    """Start the job for good, with a micro-batch (and a checkpoint commit) every ``every``."""
    return (
        stream.writeStream.foreachBatch(handler).outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
