"""A live ranking of items by their views, open to SQL while the stream runs.

A first stream publishes the views that each batch adds to an item. A second one
keeps the totals in Spark's state store, and turns each batch into moves from
one count to another. These change a dozen nodes each in the tree of
:mod:`tidemark.operators.rank_tree`; items that only shift because others pass
them cost nothing. Ranks are worked out from the tree when SQL asks for them.

Each batch writes only what it changed. Every ``MERGE_EVERY`` batches all
changes so far are merged into one table, so readers never go far back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.rank_tree import TREE, tree_changes, tree_ranks
from tidemark.streaming.batches import BatchFolders, run_available, run_continuously, use_keyed_state
from tidemark.streaming.views import VIEW

ADDED = StructType().add("item_id", "long").add("added", "long")
MOVES = StructType().add("item_id", "long").add("view_count", "long").add("last", "integer")
COUNTS = StructType().add("item_id", "long").add("view_count", "long")
#: The last published batch that is ranked, and the largest count and item so far.
REACHED = StructType().add("last", "integer").add("most", "long").add("last_item", "long")

MERGE_EVERY = 20


def _merged_counts(rows: DataFrame) -> DataFrame:
    """The newest count of every item, which is its largest."""
    return rows.groupBy("item_id").agg(F.max("view_count").alias("view_count"))


def _merged_tree(rows: DataFrame) -> DataFrame:
    return rows.groupBy("level", "node").agg(F.sum("items").alias("items")).where("items <> 0")


class ItemRankingStream:
    """Ranks items over a stream of the behaviour log; ``name`` is the SQL view of the newest ranking.

    Every view counts, repeated rows included, and none is ever late.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "item_ranking", merge_every: int = MERGE_EVERY) -> None:
        self.spark, self.name, self.merge_every = spark, name, merge_every
        self.folders = BatchFolders(spark, root)
        self.second_checkpoint = f"{self.folders.root}/second-checkpoint"

    def handle(self, log: DataFrame, batch_id: int) -> None:
        added = log.where(F.col("behavior") == VIEW).groupBy("item_id").agg(F.count("*").alias("added"))
        self.folders.publish(added, "added", batch_id)

    def totals(self) -> DataFrame:
        """The second stream: each item's views, and the last published batch that adds to them."""
        added = self.folders.published("added", ADDED)
        return added.groupBy("item_id").agg(F.sum("added").alias("view_count"), F.max("batch_id").alias("last"))

    def rank(self, totals: DataFrame, batch_id: int) -> None:
        """Write what the views published since the batch before change in the counts and in the tree."""
        f = self.folders
        f.write_output(totals, "counts", batch_id)
        totals = f.read_before("counts", batch_id + 1, MOVES)
        before = f.read_before("reached", batch_id, REACHED).first() or (-1, 0, 0)
        now = totals.agg(F.max("last"), F.max("view_count"), F.max("item_id")).first()
        reached = tuple(old if new is None else max(old, new) for old, new in zip(before, now))
        added = f.read_output("added", ADDED).where(F.col("batch_id").between(before[0] + 1, reached[0]))
        moves = totals.join(added.groupBy("item_id").agg(F.sum("added").alias("added")), "item_id").select(
            "item_id", (F.col("view_count") - F.col("added")).alias("before"), F.col("view_count").alias("after")
        )
        f.write_output(tree_changes(moves, "item_id"), "tree", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            earlier = batch_id + 1 - self.merge_every
            f.write_output(_merged_counts(self._since("counts", COUNTS, earlier, batch_id)), "merged_counts", batch_id)
            f.write_output(_merged_tree(self._since("tree", TREE, earlier, batch_id)), "merged_tree", batch_id)
        f.write_output(self.spark.createDataFrame([reached], REACHED), "reached", batch_id)
        self._show(batch_id, reached)

    def _since(self, output: str, schema: StructType, merged: int, batch_id: int) -> DataFrame:
        """Rows of the first ``merged`` batches, from their merged table, and those of the later ones up to ``batch_id``."""
        later = self.folders.read_output(output, schema).where(F.col("batch_id").between(merged, batch_id)).drop("batch_id")
        return self.folders.read_before(f"merged_{output}", merged, schema).union(later)

    def _show(self, batch_id: int, reached: tuple[int, int, int]) -> None:
        """Put the ranking after batch ``batch_id`` behind the view."""
        merged = (batch_id + 1) // self.merge_every * self.merge_every
        counts = _merged_counts(self._since("counts", COUNTS, merged, batch_id))
        tree = _merged_tree(self._since("tree", TREE, merged, batch_id))
        ranked = tree_ranks(counts, tree, "view_count", "item_id", reached[1], reached[2])
        ranked.select("rank", "item_id", "view_count").createOrReplaceTempView(self.name)

    def latest(self) -> DataFrame:
        """The ranking after the newest batch, which also becomes the view; after a restart it is there before any new batch."""
        newest = self.folders.read_output("reached", REACHED).orderBy(F.desc("batch_id")).first()
        self._show(newest["batch_id"] if newest else -1, tuple(newest)[:3] if newest else (-1, 0, 0))
        return self.spark.table(self.name)

    def run(self, log: DataFrame) -> None:
        """Read the log to its end."""
        use_keyed_state(self.spark)
        run_available(log, self.handle, self.folders.checkpoint)
        run_available(self.totals(), self.rank, self.second_checkpoint, "update")

    def start(self, log: DataFrame, every: str = "1 minute"):
        """Rank for good, with the ranks brought up to date every ``every``; returns the second of the two streams."""
        use_keyed_state(self.spark)
        self.folders.make_output("added")
        run_continuously(log, self.handle, self.folders.checkpoint, every)
        return run_continuously(self.totals(), self.rank, self.second_checkpoint, every, "update")
