"""Users' own flat maps as table functions, for SQL and DataFrames alike.

A flat map gives any number of rows for each one. Where built-in functions cannot say
which, a Python function can, and :func:`register_flat_map` makes it callable:

    def changes():
        before = None
        def apply(row):
            nonlocal before
            if row.status != before:
                yield before, row.status
            before = row.status
        return apply

    register_flat_map(spark, "changes", changes, "before string, after string")
    spark.sql("SELECT * FROM changes(TABLE(log) PARTITION BY host ORDER BY (at), 'host, at')")

The rows of a partition come to one task, in order, and share what the function remembers.
Choose partitions that stay small, or leave ``PARTITION BY`` out if it remembers nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

#: Gives the rows that come of one row, as tuples.
FlatMap = Callable[[Row], Iterable[tuple]]


def _names(keep: str | None) -> list[str]:
    return [name.strip() for name in (keep or "").split(",") if name.strip()]


def register_flat_map(spark: SparkSession, name: str, begin: Callable[[], FlatMap], output: str) -> None:
    """Register table function ``name(TABLE(...), keep)`` for the flat map that ``begin`` makes anew for each partition.

    ``output`` declares the columns that it gives. ``keep`` optionally lists columns of the
    input, separated by commas, that every row carries in front of them with their own types.
    """
    # The process that works out the columns gets no package files, so both modules are sent by value.
    for module in {__name__, begin.__module__} - {"__main__"}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    fields = StructType.fromDDL(output).fields

    class Function:
        def __init__(self) -> None:
            self._apply = begin()

        @staticmethod
        def analyze(rows: AnalyzeArgument, keep: AnalyzeArgument | None = None) -> AnalyzeResult:
            if not rows.isTable:
                raise ValueError("the first argument must be a table: TABLE(...)")
            missing = set(_names(keep and keep.value)) - set(rows.dataType.names)
            if missing:
                raise ValueError(f"no such columns to keep: {', '.join(sorted(missing))}")
            return AnalyzeResult(StructType([*(rows.dataType[kept] for kept in _names(keep and keep.value)), *fields]))

        def eval(self, row: Row, keep: str | None = None) -> Iterator[tuple]:
            kept = tuple(row[column] for column in _names(keep))
            for found in self._apply(row):
                yield (*kept, *found)

    spark.udtf.register(name, F.udtf(Function))
