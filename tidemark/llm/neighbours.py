"""Nearest neighbours by inner product, searched through one-bit codes.

Every vector is turned by the same random rotation and keeps one bit for each
coordinate: its sign. Together with the vector's length and one correction, how
well the signs stand for the direction, the bits give an estimate of its inner
product with any query, and a bound on the estimate's error. A query, cut to
four bits a coordinate, is compared with packed codes by counting common bits.
Its most promising vectors are scored exactly; after that only those are whose
bound reaches the worst score among the best so far.

The error is that of a random direction, so the bound holds with a probability,
not always: at three standard deviations one true neighbour in about a thousand
may be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.vector_blocks import matrix, meet_in_blocks, usable

SEED = 20_011
#: Short vectors are rotated into so many coordinates, as more bits make smaller errors.
LEAST_BITS = 256
#: Bits that a query keeps of each rotated coordinate.
QUERY_BITS = 4
#: Standard deviations of an estimate's error that its bound allows for.
DEVIATIONS = 3.0


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation that takes vectors of ``dimensions`` to a multiple of 64 coordinates."""
    bits = max(LEAST_BITS, -(-dimensions // 64) * 64)
    turned, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, dimensions)))
    return turned.T


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the inner product of signs and direction."""
    # Scaled first, so that the squares of very large or small numbers stay in range.
    scale = np.abs(vectors).max(axis=1)
    lengths = scale * np.linalg.norm(vectors / scale[:, None], axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


class Codes:
    """The codes of a block of vectors, ready to be compared with queries."""

    def __init__(self, packed: np.ndarray, lengths: np.ndarray, fits: np.ndarray) -> None:
        self.words = np.ascontiguousarray(packed.view(np.uint64).T)
        self.ones = np.bitwise_count(self.words).sum(axis=0, dtype=np.float64)
        self.lengths, self.fits = lengths, fits

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The estimated inner product of each vector with ``query``, and the bound on its error."""
        turned = query @ rotation(len(query))
        bits, least = len(turned), turned.min()
        step = (turned.max() - least) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((turned - least) / step).astype(np.uint8)
        common = np.zeros(self.words.shape[1], np.uint32)
        for i in range(QUERY_BITS):
            for word, plane in zip(self.words, np.packbits(levels >> i & 1).view(np.uint64)):
                common += np.bitwise_count(word & plane).astype(np.uint32) << i
        signed = (2 * (least * self.ones + step * common) - turned.sum()) / np.sqrt(bits)
        lost = (1 - self.fits**2) * (query @ query) / (bits - 1) + step**2 / 12
        scale = self.lengths / self.fits
        return signed * scale, DEVIATIONS * np.sqrt(np.maximum(lost, 0)) * scale


def best_of(codes: Codes, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: object, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``k`` vectors nearest to ``query``, but for those with the id ``own``."""
    # Row by row, so that equal vectors have equal scores wherever they stand.
    score = lambda at: (vectors[at] * query).sum(axis=1)
    estimated, error = codes.estimate(query)
    top = estimated + error
    top[ids == own] = -np.inf
    first = np.argpartition(-top, min(4 * k, len(top)) - 1)[: 4 * k]
    first = first[top[first] > -np.inf]
    scores = score(first)
    if len(first) == 4 * k:
        worst = np.partition(scores, -k)[-k]
        top[first] = -np.inf
        more = np.flatnonzero(top >= worst)
        first, scores = np.append(first, more), np.append(scores, score(more))
    order = np.lexsort((ids[first], -scores))[:k]
    return first[order], scores[order]


def index_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every usable vector with its code: ``id``, ``vector``, ``code``, ``length`` and ``fit``.

    Rows without an id, and vectors that are null, empty, zero or hold null or
    non-finite numbers are left out.
    """
    vector = F.col(vector_column)
    kept = df.where(usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull())
    kept = kept.select(F.col(id_column).alias("id"), vector.alias("vector"), F.size(vector).alias("dimensions"))
    schema = T.StructType(kept.schema.fields[:2] + T.StructType.fromDDL("code binary, length double, fit double").fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(lambda b: pa.Table.from_batches([b]), batches):
            sizes = table["dimensions"].to_numpy()
            for size in np.unique(sizes):
                part = table.filter(pa.array(sizes == size))
                packed, lengths, fits = encode(matrix(part["vector"]))
                made = [pa.array([bytes(code) for code in packed], pa.binary()), pa.array(lengths), pa.array(fits)]
                columns = [part["id"].combine_chunks(), part["vector"].combine_chunks(), *made]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return kept.mapInArrow(run, schema)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 20, row_values: int | None = None) -> DataFrame:
    """The ``k`` vectors of ``index`` with the largest inner product with each query, nearest first.

    ``index`` comes from ``index_vectors``, and so do ``queries``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id. Vectors with the query's own id
    are no neighbours, those of another length neither. A query with fewer than
    ``k`` others has them all; repeated queries are answered once each.
    """
    asked = queries.select("id", "vector", F.monotonically_increasing_id().alias("query"))
    id_type = index.schema["id"].dataType.simpleString()
    schema = f"query long, query_id {id_type}, vec_id {id_type}, score double"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return arrow.empty_table()
        packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        codes = Codes(packed, rows["length"].to_numpy(), rows["fit"].to_numpy())
        vectors, ids = matrix(rows["vector"]), rows["id"].to_numpy()
        found = [best_of(codes, vectors, ids, q, own, k) for q, own in zip(matrix(queries["vector"]), queries["id"].to_pylist())]
        asked = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
        at, scores = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
        columns = [queries["query"].take(asked), queries["id"].take(asked), rows["id"].take(at), pa.array(scores)]
        return pa.table(columns, names=arrow.names).cast(arrow)

    limits = {"row_values": row_values} if row_values else {}
    near = meet_in_blocks(asked, index, search, schema, **limits)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
