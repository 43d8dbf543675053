"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Parts that the rows of one key are dealt to; their set fits the bits of a long.
PARTS = 64


def part_of(column: str) -> Column:
    """The part, from 0 to ``PARTS - 1``, that a row is dealt to by the value of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")


def parts_used(column: str) -> Column:
    """Aggregate: the parts that rows are dealt to by ``column``, one bit each."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part_of(column)))


def each_part(used: str) -> Column:
    """One row for each part in a column of :func:`parts_used`."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit(F.col(used), part) == 1))


def with_lowest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``low``, the smallest ``other`` of the node.

    It is joined back by node and part, so many tasks share the links of a hub, while
    a node with few links costs no more rows than it has.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low"), parts_used("other").alias("used"))
    lowest = lowest.select("node", "low", each_part("used").alias("part"))
    return links.withColumn("part", part_of("other")).join(lowest, ["node", "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    ``edges`` holds pairs (node, other) of the same ordered type, in any
    direction. Alternating star contraction: each round hangs the larger
    neighbours of every node below its smallest one, then does the same from
    the other side, until every component is a star. The rounds grow with the
    logarithm of the longest chain. The links of a hub never meet in one task:
    their minimum is pre-aggregated and joined back in parts. Self links and repeated
    pairs are ignored; no edges give no rows.
    """
    links = materialize(
        edges.toDF("node", "other")
        .where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "links",
    )
    before = _digest(links)
    while before[0]:  # else there is nothing to join
        both = links.union(links.select("other", "node"))
        hung = with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
        joined = with_lowest(hung)
        links = materialize(
            joined.select("node", F.col("low").alias("other"))
            .union(joined.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct(),
            "links",
        )
        after = _digest(links)
        if after == before:
            break
        before = after
    stars = links.withColumnRenamed("other", "component")
    return stars.union(stars.select("component", "component").distinct())


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
