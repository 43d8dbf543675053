"""Streaming word counts over a line feed: maintained totals and per-token running totals.

Two jobs:

* :class:`WordTotalsStream` - Spark's own stateful aggregation keeps every
  word's total in the checkpointed state store and, in update mode, emits the
  totals a micro-batch changed. Partial counts are combined before the shuffle,
  so a hot word costs one row per task and batch.
* :class:`RunningWordCountStream` - one row per token occurrence with the
  word's total so far, in (line_id, position) order. A first stream publishes
  the tokens, a second one keeps the totals in Spark's state store. The counts
  within a batch come from :func:`tidemark.operators.running.running_aggregate`,
  started from the totals before it, so no task holds a hot word.

Both give the same final result however the feed is cut into micro-batches and
across stops and restarts from their checkpoints; running totals need the lines
in the order of their ids.

Run from a socket feed: ``python -m tidemark.streaming.words HOST PORT OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.tokens import space_tokens
from tidemark.operators.running import running_aggregate
from tidemark.sources.tables import ROWS_PER_BATCH, ordered_stream, read_table, table_stream
from tidemark.streaming.batches import BatchFolders, BatchHandler, run_available, run_continuously

WORD_COUNT = StructType([StructField("word", StringType()), StructField("count", LongType())])
TOKENS = StructType(
    [StructField("line_id", LongType()), StructField("position", IntegerType()), StructField("word", StringType())]
)
RUNNING = StructType([*TOKENS.fields, StructField("total", LongType())])
REACHED = StructType([StructField("last", IntegerType())])


def line_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line: the ``keep`` columns, ``position`` (int) and ``word``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col("value"))).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def update_text(updates: DataFrame, total_col: str) -> DataFrame:
    """Updates as the printed lines ``(word,total)``."""
    return updates.select(F.format_string("(%s,%d)", F.col("word"), F.col(total_col)).alias("value"))


def numbered_by_arrival(lines: DataFrame, batch_id: int) -> DataFrame:
    """``lines`` of one batch of a socket feed with a ``line_id`` that follows their arrival.

    The socket source deals lines out to its partitions in turn, so a line's
    place in its partition and the partition's number tell when it came.
    """
    partitions = lines.rdd.getNumPartitions()
    # The lower 33 bits count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    arrival = place * partitions + F.spark_partition_id()
    return lines.withColumn("line_id", F.lit(batch_id).cast("bigint") * (1 << 44) + arrival)


class WordTotalsStream:
    """Word totals kept in Spark's state store, changed totals written after every batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folders = BatchFolders(spark, root)

    def totals_of(self, lines: DataFrame) -> DataFrame:
        return line_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def handle(self, updates: DataFrame, batch_id: int) -> None:
        self.folders.write_output(updates, "updates", batch_id)

    def writer(self, lines: DataFrame):
        return self.totals_of(lines).writeStream.outputMode("update").foreachBatch(self.handle).option(
            "checkpointLocation", self.folders.checkpoint
        )

    def run(self, lines: DataFrame) -> None:
        self.writer(lines).trigger(availableNow=True).start().awaitTermination()

    def updates(self) -> DataFrame:
        """Every emitted update with the batch that emitted it."""
        return self.folders.read_output("updates", WORD_COUNT)

    def totals(self) -> DataFrame:
        """The latest total of every word: the one its last update carried."""
        return self.updates().groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


class RunningWordCountStream:
    """Per-occurrence running totals, started from the totals that Spark's state holds."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folders = BatchFolders(spark, root)
        self.second_checkpoint = f"{self.folders.root}/second-checkpoint"

    def handle(self, lines: DataFrame, batch_id: int) -> None:
        if "line_id" not in lines.columns:
            lines = numbered_by_arrival(lines, batch_id)
        self.folders.publish(line_tokens(lines, ("line_id",)), "tokens", batch_id)

    def totals(self) -> DataFrame:
        """The second stream: each word's total, and the last published batch that holds it."""
        tokens = self.folders.published("tokens", TOKENS)
        return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total"), F.max("batch_id").alias("last"))

    def emit(self, updates: DataFrame, batch_id: int) -> None:
        """Write the running totals of the tokens published since the batch before."""
        f = self.folders
        f.write_output(updates, "totals", batch_id)
        totals = f.read_before("totals", batch_id + 1, StructType([*WORD_COUNT.fields[:1], RUNNING["total"], *REACHED.fields]))
        before = f.read_before("reached", batch_id, REACHED).first()
        before = before["last"] if before else -1
        last = totals.agg(F.max("last")).first()[0]
        last = before if last is None else last
        tokens = f.read_output("tokens", TOKENS).where(F.col("batch_id").between(before + 1, last)).drop("batch_id")
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        base = totals.join(counts, "word").select("word", (F.col("total") - F.col("n")).alias("base"))
        running = running_aggregate(tokens, ["word"], ["line_id", "position"], "total", how="count", base=base, computed=True)
        f.write_output(running.select(*RUNNING.names), "running", batch_id)
        f.write_output(self.spark.createDataFrame([(last,)], REACHED), "reached", batch_id)

    def run(self, lines: DataFrame) -> None:
        """Read the feed to its end."""
        run_available(lines, self.handle, self.folders.checkpoint)
        run_available(self.totals(), self.emit, self.second_checkpoint, "update")

    def start(self, lines: DataFrame, emit: BatchHandler | None = None):
        """Run both streams for good; returns the second one, whose batches go to ``emit``."""
        self.folders.make_output("tokens")
        run_continuously(lines, self.handle, self.folders.checkpoint)
        return run_continuously(self.totals(), emit or self.emit, self.second_checkpoint, mode="update")

    def running(self) -> DataFrame:
        return self.folders.read_output("running", RUNNING).drop("batch_id")

    def printed(self) -> DataFrame:
        """The updates as ``(word,total)`` lines, in arrival order within each batch."""
        return update_text(self.running(), "total")


def run_word_totals_stream(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None):
    job = WordTotalsStream(spark, root)
    job.run(table_stream(spark, folder, "text_lines", files_per_batch))
    return job


def run_running_word_count_stream(spark: SparkSession, folder: str, root: str, rows_per_batch: int = ROWS_PER_BATCH):
    """Run the job over the ``text_lines`` table replayed in line order."""
    job = RunningWordCountStream(spark, root)
    lines = read_table(spark, folder, "text_lines").select("line_id", "value")
    job.run(ordered_stream(lines, "line_id", f"{job.folders.root}/landing", rows_per_batch))
    return job


def main(argv: list[str] | None = None) -> None:
    """Running word count over a socket line feed; updates are written as ``(word,total)`` text lines."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("host")
    parser.add_argument("port", type=int)
    parser.add_argument("output", help="folder for checkpoints, state and the printed updates")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("running-word-count").getOrCreate()
    job = RunningWordCountStream(spark, args.output)
    feed = spark.readStream.format("socket").option("host", args.host).option("port", args.port).load()

    def emit_and_print(updates: DataFrame, batch_id: int) -> None:
        job.emit(updates, batch_id)
        running = job.folders.read_before("running", batch_id + 1, RUNNING)
        update_text(running, "total").write.mode("overwrite").text(f"{args.output}/printed/batch_id={batch_id}")

    job.start(feed, emit_and_print)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
