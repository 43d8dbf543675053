"""Ranks read from a tree of counts against a full ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.rank_tree import TREE, tree_changes, tree_ranks
from tidemark.operators.ranking import full_rank

MOVES = "key long, before long, after long"


def test_ranks_equal_a_full_ranking_after_every_change(spark):
    rnd, counts, tree = random.Random(3), {}, spark.createDataFrame([], TREE)
    keys = [-(1 << 61), -7, -1, 0, 1, 2, 3, (1 << 40) + 1, (1 << 62) - 1, *rnd.sample(range(4, 5000), 60)]
    for size in (1, 40, 69, 30):
        moves = []
        for key in rnd.sample(keys, size):
            after = rnd.choice([0, 1, 1, 2, 3, 8, 1000])
            moves.append((key, counts.get(key, 0), after))
            counts[key] = after
        changes = tree_changes(spark.createDataFrame(moves, MOVES), "key")
        tree = spark.createDataFrame(tree.union(changes).groupBy("level", "node").agg(F.sum("items").alias("items")).collect(), TREE)
        ranked = spark.createDataFrame([(k, c) for k, c in counts.items() if c], "key long, n long")
        found = tree_ranks(ranked, tree, "n", "key", 1000, (1 << 62) - 1)
        expected = full_rank(ranked, [], "n", "key", piece_rows=20)
        assert sorted(map(tuple, found.select("key", "n", "rank").collect())) == sorted(
            map(tuple, expected.select("key", "n", "rank").collect())
        )
    some = tree_ranks(ranked.where("key in (0, 3)"), tree, "n", "key", 1000, (1 << 62) - 1)
    ranks = {r["key"]: r["rank"] for r in expected.collect()}
    assert {r["key"]: r["rank"] for r in some.collect()} == {k: ranks[k] for k in (0, 3) if k in ranks}


def test_moves_that_change_nothing_leave_no_nodes(spark):
    assert tree_changes(spark.createDataFrame([(5, 2, 2), (6, 0, 0)], MOVES), "key").count() == 0
    assert tree_changes(spark.createDataFrame([], MOVES), "key").count() == 0


def test_no_node_is_looked_up_by_most_rows(spark):
    moves = spark.range(20_000).select(F.col("id").alias("key"), F.lit(0).alias("before"), F.lit(1).alias("after"))
    tree = tree_changes(moves, "key")
    children = tree.where("level % 8 < 5").groupBy("level", F.shiftright("node", 12)).count()
    assert children.agg(F.max("count")).first()[0] <= 4096
    ranked = tree_ranks(moves.selectExpr("key", "after AS n"), tree, "n", "key", 1, 20_000)
    assert ranked.where("rank <> key").count() == 0 and ranked.count() == 20_000
