"""Running a per-text function over a table in Arrow batches of bounded size.

Every text operator of this package that works in Python goes through
``map_texts``: only the key and the text columns travel to the Python workers,
whatever other columns the table has, and the function sees slices of at most
``SLICE_BYTES`` of text (or one longer text) at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20
#: Bytes that Spark sends to a Python worker at once; its default of 64 MB is held several times over.
BATCH_BYTES = 4 << 20

Columns = dict[str, object]

_held: dict[tuple, object] = {}


def held_alone(load: Callable) -> Callable:
    """``load`` with its last result remembered until another call of any function marked so.

    A worker goes on from one operator to the next. It would otherwise keep the
    vocabularies and tables of all of them, beside what the present one needs.
    """

    @wraps(load)
    def get(*args):
        key = (load.__module__, load.__qualname__, *args)
        if key not in _held:
            _held.clear()
            _held[key] = load(*args)
        return _held[key]

    return get


def use_small_batches(spark: SparkSession) -> None:
    """Let Arrow batches be bounded by bytes, as texts may be long; applies to the session's later queries."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary array, each holding about ``limit`` bytes or one longer value."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def map_texts(
    df: DataFrame,
    function: Callable[[list[bytes | None]], Columns],
    fields: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """One output row per input row: the key, the ``keep`` columns and what ``function`` returns.

    ``function`` takes the UTF-8 bytes of some texts (``None`` for null) and
    returns the columns named in ``fields`` (a DDL string) with as many values.
    """
    use_small_batches(df.sparkSession)
    picked = df.select(F.col(id_column), *[F.col(c) for c in keep], F.col(text_column).cast("binary").alias("text"))
    made = T.StructType.fromDDL(fields)
    out = T.StructType(picked.schema.fields[:-1] + made.fields)
    arrow = to_arrow_schema(out)
    n_kept = len(picked.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(n_kept)
            for start, stop in byte_slices(texts, slice_bytes):
                part = batch.slice(start, stop - start)
                got = function(part.column(n_kept).to_pylist())
                arrays = [part.column(i).cast(arrow.field(i).type) for i in range(n_kept)]
                arrays += [pa.array(got[f.name], type=arrow.field(f.name).type) for f in made.fields]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return picked.mapInArrow(run, out)


def text_result(text: Column, function: Callable[[list[bytes | None]], Columns], fields: str) -> Column:
    """What ``function`` (as in ``map_texts``) returns for each text, as a struct column.

    For steps that keep, drop or change rows in place, with all their columns.
    Each text is worked on once, however many expressions use the result.
    """

    use_small_batches(SparkSession.active())
    made = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(made)

    @F.arrow_udf(made)
    def run(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        parts = [function(texts.slice(a, b - a).to_pylist()) for a, b in byte_slices(texts)]
        columns = [pa.chunked_array([pa.array(part[f.name], f.type) for part in parts], f.type) for f in arrow]
        return pa.StructArray.from_arrays([column.combine_chunks() for column in columns], fields=list(arrow))

    # Otherwise a filter on the result runs the function a second time, in worker processes of its own.
    return run.asNondeterministic()(text)
