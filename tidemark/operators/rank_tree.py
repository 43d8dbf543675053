"""Exact ranks kept up to date by changing only what moves.

Rows are ranked by a count, the largest first, then by a numeric key, the
smallest first. Sorting them again after each change would touch every row, as
one that rises shifts all that it passes. A tree of counts avoids that. For each
count it halves the range of keys ``_BITS`` times from one band to the next, and
a node holds the number of rows in its range. A row that moves changes one node
of each band.

Ranks are worked out from the widest nodes down: a node begins where its parent
does, after the rows of its smaller siblings. So no node is looked up by more
than ``2 ** _BITS`` others, however many rows there are.

A tree is a table of ``level``, ``node`` and ``items``; the level tells count and band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import materialize

TREE = StructType().add("level", "long").add("node", "long").add("items", "long")

#: Added to keys, as the places of a tree are not negative.
_ORIGIN = 1 << 62
_BITS = 12
#: Enough for places of 63 bits; a level has room for 8.
_BANDS = 6
#: Moves that one task turns into changes of nodes, about.
MOVES_PER_TASK = 250_000


def _level(count: Column, band: int) -> Column:
    return count * 8 + band


def tree_changes(moves: DataFrame, key_col: str) -> DataFrame:
    """What ``moves`` add to the nodes of a tree: the sum of all changes so far is the tree.

    A move has the key's count ``before`` (0 for a new key) and ``after`` (0 for
    one that goes). Keys are whole numbers between -2^62 and 2^62.
    """
    moves = materialize(moves.where("before <> after").select(key_col, "before", "after"), "moves")
    tasks = max(moves.sparkSession.sparkContext.defaultParallelism, -(-moves.count() // MOVES_PER_TASK))
    side = lambda name, sign: F.struct(F.col(name).cast("bigint").alias("count"), F.lit(sign).alias("change"))
    place = (F.col(key_col) + F.lit(_ORIGIN)).alias("place")
    rows = moves.repartition(tasks).select(place, F.inline(F.array(side("before", -1), side("after", 1)))).where("count > 0")
    touched = [
        F.struct(_level(F.col("count"), band).alias("level"), F.shiftright("place", _BITS * band).alias("node"))
        for band in range(_BANDS)
    ]
    nodes = rows.select("change", F.inline(F.array(*touched))).groupBy("level", "node")
    return nodes.agg(F.sum("change").alias("items")).where("items <> 0")


def tree_ranks(rows: DataFrame, tree: DataFrame, count_col: str, key_col: str, most: int, last: int) -> DataFrame:
    """``rows`` with their zero-based ``rank`` among all rows of the ``tree``, which has one row for each node.

    ``rows`` may be any part of the ranked ones, each once. Nodes beyond the count
    ``most`` and the key ``last`` are not read, so these are the largest in the tree, or more.
    """
    def nodes(band: int) -> DataFrame:
        wanted = F.col("level").between(0, most * 8 + 7) & (F.col("node") <= (last + _ORIGIN) >> (_BITS * band))
        found = tree.where(wanted & (F.col("level") % 8 == band))
        return found.select(F.shiftright("level", 3).alias("_count"), "node", F.shiftright("node", _BITS).alias("_parent"), "items")

    # One row for each different count, of which there are few: n of them take n * n / 2 counted things.
    sizes = nodes(_BANDS - 1).groupBy("_count", "_parent").agg(F.sum("items").alias("items"))
    larger = Window.orderBy(F.desc("_count")).rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("_count", "_parent", F.coalesce(F.sum("items").over(larger), F.lit(0)).alias("_begins"))
    smaller = Window.partitionBy("_count", "_parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    for band in reversed(range(_BANDS)):
        begin = F.col("_begins") + F.coalesce(F.sum("items").over(smaller), F.lit(0))
        begins = nodes(band).join(begins, ["_count", "_parent"]).select("_count", F.col("node").alias("_parent"), begin.alias("_begins"))
    placed = rows.select(key_col, count_col, F.col(count_col).cast("bigint").alias("_count"), (F.col(key_col) + F.lit(_ORIGIN)).alias("_parent"))
    return placed.join(begins, ["_count", "_parent"]).select(key_col, count_col, F.col("_begins").alias("rank"))
