"""Benchmark passages inside documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words, and a window is a
set of shingles. A document that contains a window contains all its shingles,
so one of them is enough to find every candidate: the one that is rarest in the
corpus. The rarest shingles are joined to the documents' shingles; a candidate
must then fit into its document from where it would have to begin, and last of
all its words are compared.

The benchmark stays a table of its own, whatever its size. Two passes over the
documents suffice: one counts shingles, one finds the rare ones. Both know the
wanted shingles only by a bitmap of fixed size, which keeps almost all words
from being shuffled; the joins drop what it lets through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.batches import byte_slices, use_small_batches
from tidemark.llm.words import Words
from tidemark.session import materialize

#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3
#: Shingles are known to workers by so many leading bits of their hash: 8 MB.
BITS = 26
#: Bits in one value of Spark's bitmap functions.
_BUCKET = 1 << 15

_HITS = "array<struct<shingle: long, at: int, starts: array<int>, around: binary>>"


def _windows(benchmark: DataFrame, window: int, item_column: str) -> DataFrame:
    """The shingles of every item by ``row`` and word, and as ``passage`` the window that begins with each, if any."""
    picked = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
        F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"),
    )
    out = T.StructType.fromDDL("item string, row long, at int, shingle long, length int, size int, passage binary")
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, row, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = Words([text])
                n = int(words.counts[0])
                size, length = min(window, n), min(SHINGLE, window, n)
                if not n:
                    continue
                passages = [words.joined(a, a + size) + b" " for a in range(n - size + 1)]
                found = words.hashes(length).astype(np.int64)
                columns = [[item] * len(found), [row] * len(found), range(len(found)), found, [length] * len(found),
                           [size] * len(found), passages + [None] * (len(found) - len(passages))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return materialize(picked.mapInArrow(run, out), "benchmark_windows")


def _bitmap(shingles: DataFrame) -> Broadcast:
    """The leading ``BITS`` bits of every ``shingle``, as a set that all workers get."""
    bit = F.shiftrightunsigned("shingle", 64 - BITS)
    parts = shingles.select(F.call_function("div", bit, F.lit(_BUCKET)).alias("part"), (bit % _BUCKET).alias("bit"))
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        bits[part * _BUCKET // 8 : (part + 1) * _BUCKET // 8] = np.frombuffer(found, np.uint8)
    return shingles.sparkSession.sparkContext.broadcast(bits)


def _standing(words: Words, lengths: list[int], bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By length, the hash and first word of the shingles that the bitmap may hold."""
    unused = np.uint64(65 - (8 * len(bits)).bit_length())
    for length in lengths:
        hashes = words.hashes(length)
        bit = hashes >> unused
        at = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
        at = at[at + length <= words.first[words.text_of_word[at] + 1]]
        yield length, hashes[at].astype(np.int64), at


def _corpus_counts(texts: DataFrame, lengths: list[int], wanted: Broadcast) -> DataFrame:
    """How often the wanted shingles stand in the documents, and a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(0)):
                words = Words(batch.column(0).slice(a, b - a).to_pylist())
                for _, found, _ in _standing(words, lengths, wanted.value):
                    shingle, times = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"shingle": shingle, "times": times})

    return texts.mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))


def _with_hits(df: DataFrame, window: int, lengths: list[int], wanted: Broadcast) -> DataFrame:
    """Every document's key, a number of its own, its count of words, and the wanted shingles in it.

    A shingle comes with the words around it that a window could cover, each
    followed by a space; ``starts`` tells where those up to its first word begin.
    """
    key = df.schema.fields[0]
    out = T.StructType([key, *T.StructType.fromDDL(f"row long, n_words long, hits {_HITS}").fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(batch.column(2)):
                part = batch.slice(a, b - a)
                words = Words(part.column(2).to_pylist())
                hits = [[] for _ in range(len(part))]
                for length, found, places in _standing(words, lengths, wanted.value):
                    texts = words.text_of_word[places]
                    firsts = np.maximum(words.first[texts], places - window + length)
                    lasts = np.minimum(words.first[texts + 1], places + window)
                    for shingle, at, text, first, last in zip(*(x.tolist() for x in (found, places, texts, firsts, lasts))):
                        starts = words.starts[first : at + 1]
                        around = words.joined(first, last) + b" "
                        hits[text].append((shingle, at - int(words.first[text]), (starts - starts[0]).tolist(), around))
                columns = [part.column(0), part.column(1), words.counts, hits]
                arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return materialize(df.mapInArrow(run, out), "rare_shingles")


def benchmark_overlap(
    df: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """How much of every document stands in ``benchmark`` (columns ``item_column`` and ``text``).

    Columns: the key; ``n_words``; ``n_hit``, words inside a run of ``window``
    words of an item, or inside a whole item of fewer; ``items``, the sorted
    keys of those items as text; and ``contaminated``, true if any word is hit
    and those hit make up ``share`` of the words. Null and empty texts have no
    words and hit nothing, and neither does an empty benchmark. Repeated
    documents are judged each; other columns are ignored.
    """
    use_small_batches(df.sparkSession)
    text = F.col(text_column).cast("binary").alias("text")
    windows = _windows(benchmark, window, item_column)
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())

    counts = _corpus_counts(df.select(text), lengths, _bitmap(windows))
    covered = Window.partitionBy("row").orderBy("at").rowsBetween(0, max(window - SHINGLE, 0))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "shingle")).over(covered)
    ranked = windows.join(counts, "shingle", "left").withColumn("rarest", rarest).where("passage is not null")
    chosen = ranked.select("passage", "size", "rarest.shingle", (F.col("rarest.at") - F.col("at")).alias("offset")).distinct()
    chosen = materialize(chosen, "rarest_shingles")

    numbered = df.select(id_column, F.monotonically_increasing_id().alias("row"), text)
    documents = _with_hits(numbered, window, lengths, _bitmap(chosen))
    hits = documents.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    begin = F.get("starts", F.size("starts") - 1 - F.col("offset"))
    matched = hits.join(chosen, "shingle").where(F.substr("around", begin + 1, F.length("passage")) == F.col("passage"))
    start = F.col("at") - F.col("offset")
    matched = matched.select("row", "passage", F.struct(start.alias("start"), (start + F.col("size")).alias("end")).alias("span"))
    owners = windows.where("passage is not null").select("passage", "item").distinct()
    found = matched.join(owners, "passage").groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.array_sort(F.collect_set("span")).alias("spans")
    )
    zero = F.lit(0).cast("int")
    words_hit = F.aggregate(
        "spans", F.struct(zero.alias("n"), zero.alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(zero, s["end"] - F.greatest(s["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
        lambda done: done["n"].cast("long"),
    )
    judged = documents.drop("hits").join(found.select("row", "items", words_hit.alias("n_hit")), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    # A quotient that equals the share is rounded to the same number, unlike a product.
    return judged.select(
        id_column, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (F.try_divide(n_hit, "n_words") >= share)).alias("contaminated"),
    )
