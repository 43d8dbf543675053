"""Bringing a set of query vectors together with all vectors, block by block.

Both sides are dealt at random into blocks of bounded size, and every block of
queries meets every block of vectors in a task of its own. No task holds more
than one block of each, whatever the number of vectors or how alike they are.
Vectors of different lengths have no inner product and never meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers in one block's vectors, at most about so many.
BLOCK_VALUES = 1 << 22
#: Small tables are still dealt to several tasks, but not in blocks of fewer vectors than this.
LEAST_ROWS = 1024
KEYS = ["dimensions", "query_block", "row_block"]


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def blocks(count: int, dimensions: int, values: int = BLOCK_VALUES, least: int = 1) -> int:
    """The number of blocks for ``count`` vectors: ``least``, if that leaves each enough rows, or more."""
    return max(1, -(-count * dimensions // values), min(least, count // LEAST_ROWS))


def meet_in_blocks(
    queries: DataFrame, rows: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    query_values: int = BLOCK_VALUES, row_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``function`` of each block of ``queries`` and each block of ``rows``; both have a column ``vector``."""
    size = lambda df: df.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_queries, n_rows = blocks(*size(queries), query_values), blocks(*size(rows), row_values, cores)
    dealt = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("dimensions")
    left = queries.select("*", length, dealt(n_queries).alias("query_block")).select("*", every(n_rows).alias("row_block"))
    right = rows.select("*", length, dealt(n_rows).alias("row_block")).select("*", every(n_queries).alias("query_block"))
    return left.groupBy(*KEYS).cogroup(right.groupBy(*KEYS)).applyInArrow(function, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
