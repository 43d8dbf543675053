"""Rankings inside groups: top-N leaderboards and full rankings.

``top_n`` uses ``row_number() <= n``, which Spark plans as a window-group limit
applied before and after the shuffle, so each task ships at most ``n`` rows per
group however hot the group is.

``full_rank`` ranks every row of a group by a count (descending) and a numeric
key (ascending) without sorting a whole group in one task: the group is cut
into pieces by count level and by ranges of the key (bounds from approximate
quantiles), each piece is ranked locally, and each piece's offset is the number
of rows in the pieces before it - an exact rank, however large one group gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import rank_label
from tidemark.session import materialize

#: Rows that one task ranks or sums, about.
PIECE_ROWS = 2_000_000


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a zero-based, gap-free rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .withColumn(rank_col, (F.col("_rn") - 1).cast("bigint"))
        .drop("_rn")
    )


def piece_count(df: DataFrame, piece_rows: int) -> int:
    """How many pieces of about ``piece_rows`` rows ``df`` makes; cheap for a table or a cached frame."""
    return max(1, -(-df.count() // piece_rows))


def range_pieces(df: DataFrame, column: str, pieces: int, out: str, rel_error: float | None = None) -> DataFrame:
    """Add ``out``: the index of the approximate-quantile range that ``column`` falls in.

    The index never decreases as the value grows, so ordering by (piece, value)
    is ordering by value. Only ``pieces`` bounds travel to the driver.
    """
    if pieces <= 1:
        return df.withColumn(out, F.lit(0.0))
    probs = [i / pieces for i in range(1, pieces)]
    err = rel_error if rel_error is not None else 1.0 / (4 * pieces)
    bounds = sorted({b for b in df.approxQuantile(column, probs, err) if b is not None})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    staged = df.withColumn("_piece_in", F.col(column).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_piece_in", outputCol=out, handleInvalid="keep")
        .transform(staged)
        .drop("_piece_in")
    )


def full_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    key_col: str,
    rank_col: str = "rank",
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Rank every row of each group by ``count_col`` descending, then ``key_col`` ascending.

    Ranks are zero-based and gap-free; ``key_col`` must be numeric and unique
    within a group. The input is read several times (row count, range bounds,
    piece sizes, local ranks), so it is computed once and written below the
    shared checkpoint folder. Key ranges hold about ``piece_rows`` rows.
    """
    df = materialize(df, "full_rank")
    pieces = piece_count(df, piece_rows)
    # As whole numbers: Spark would shuffle once more to group by floating-point ones.
    cut = range_pieces(df, key_col, pieces, "_kp").withColumn("_kp", F.col("_kp").cast("int"))
    piece = [*group_cols, count_col, "_kp"]
    sizes = cut.groupBy(*piece).agg(F.count(F.lit(1)).alias("_piece_rows"))
    before = Window.partitionBy(*group_cols).orderBy(F.desc(count_col), F.asc("_kp")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(*piece, F.coalesce(F.sum("_piece_rows").over(before), F.lit(0)).alias("_offset"))
    # Tasks sort about as many rows as a piece has, however many rows there are in all.
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, pieces)
    local = cut.repartition(tasks, *piece).withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy(key_col)))
    return (
        local.join(offsets.repartition(tasks, *piece), piece, "inner")
        .withColumn(rank_col, (F.col("_local") - 1 + F.col("_offset")).cast("bigint"))
        .drop("_kp", "_local", "_offset")
    )


def small_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank all rows of a small table (such as one row per year) in ``order``, zero-based."""
    return df.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def labelled(df: DataFrame, rank_col: str = "rank", label_col: str = "rank_label") -> DataFrame:
    """Add 'No<rank>' labels."""
    return df.withColumn(label_col, rank_label(F.col(rank_col)))
