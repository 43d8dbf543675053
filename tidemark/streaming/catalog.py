"""The release-year ranking kept current over the catalogue read as a stream.

Spark's stateful aggregation keeps the count per release year in the
checkpointed state store; in complete mode every micro-batch hands over the
whole year table (one row per distinct year), which is ranked and written as
that batch's ranking. The newest ranking covers all input so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.text import usable_release_date, year_prefix
from tidemark.operators.ranking import labelled, small_rank
from tidemark.sources.tables import table_stream
from tidemark.streaming.batches import BatchFolders

RANKING = StructType(
    [StructField("rank_label", StringType()), StructField("release_year", StringType()), StructField("num", LongType())]
)


class YearRankingStream:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folders = BatchFolders(spark, root)

    @staticmethod
    def year_counts(rows: DataFrame) -> DataFrame:
        kept = rows.where(usable_release_date(F.col("release_date")))
        return kept.groupBy(year_prefix(F.col("release_date")).alias("release_year")).agg(
            F.count(F.lit(1)).alias("num")
        )

    def handle(self, counts: DataFrame, batch_id: int) -> None:
        ranked = labelled(small_rank(counts, [F.desc("num"), F.asc("release_year")]))
        self.folders.write_output(ranked.select("rank_label", "release_year", "num"), "rankings", batch_id)

    def run(self, rows: DataFrame) -> None:
        (
            self.year_counts(rows)
            .writeStream.outputMode("complete")
            .foreachBatch(self.handle)
            .option("checkpointLocation", self.folders.checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def latest(self) -> DataFrame:
        """The ranking written by the newest batch."""
        all_rankings = self.folders.read_output("rankings", RANKING)
        newest = all_rankings.agg(F.max("batch_id").alias("batch_id"))
        return all_rankings.join(F.broadcast(newest), "batch_id").drop("batch_id")


def run_year_ranking_stream(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None):
    job = YearRankingStream(spark, root)
    job.run(table_stream(spark, folder, "game_catalog", files_per_batch))
    return job
