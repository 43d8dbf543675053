"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 * r`` bits have a bit string
halfway between them that is within ``r`` bits of both. So every fingerprint
emits all its variants within ``r`` bits, the variants are shuffled, and
fingerprints that meet in a variant are near duplicates. All that meet there
are within ``2 * r`` bits of each other, so linking each to the smallest of
them joins the same groups as linking all pairs, however large the crowd.

A 64-bit ball of radius 2 has 2,081 variants, while few fingerprints have any
neighbour. A sieve therefore runs first, by the same principle on part of the
bits: of three blocks of the fingerprint, the two that differ least differ in
at most two thirds of the distance, so variants of those two blocks within
half of that must meet. It never loses a neighbour, and what it lets through
by chance is settled by the full balls.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tidemark.llm.batches import map_texts
from tidemark.llm.components import connected_components, each_part, part_of, parts_used
from tidemark.session import materialize

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, or of the whole text if it has fewer."""
    found = text.lower().split()
    if not found:
        return np.empty(0, ">u8")
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    last = min(words, len(found)) - 1
    return np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[last:])]), ">u8")


def fingerprint(text: bytes | None, words: int) -> int:
    """The bits set in over half of the text's shingle hashes, as a signed 64-bit number."""
    hashes = shingle_hashes(text or b"", words)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: list[int], radius: int) -> list[int]:
    """Every mask that flips at most ``radius`` of the given bits."""
    return [_signed(sum(1 << p for p in chosen)) for n in range(radius + 1) for chosen in combinations(positions, n)]


def _with_possible_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that meet another one in a variant of two of their three blocks."""
    edges = [0, BITS // 3, 2 * BITS // 3, BITS]
    blocks = [list(range(a, b)) for a, b in zip(edges, edges[1:])]
    keys = []
    for left_out in blocks:
        kept = [p for block in blocks if block is not left_out for p in block]
        mask = _signed(sum(1 << p for p in kept))
        keys += [(mask, flip) for flip in _flips(kept, -(-(2 * distance // 3) // 2))]
    number = lambda value, name: F.lit(value).cast("long").alias(name)
    pairs = F.array(*[F.struct(number(mask, "mask"), number(flip, "flip")) for mask, flip in keys])
    variants = prints.select("print", F.explode(pairs).alias("by")).select(
        "print", F.col("print").bitwiseAND(F.col("by.mask")).bitwiseXOR(F.col("by.flip")).alias("variant")
    )
    met = variants.withColumn("met", F.count("*").over(Window.partitionBy("variant")))
    return met.where("met > 1").select("print").distinct()


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (print, hub) that join all of the distinct ``prints`` within ``distance`` bits of each other."""
    if distance % 2:
        raise ValueError("the largest distance must be even, so that two equal balls meet")
    flips = F.array(*[F.lit(flip).cast("long") for flip in _flips(list(range(BITS)), distance // 2)])
    variants = _with_possible_neighbours(prints, distance).select("print", F.explode(flips).alias("flip"))
    variants = variants.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    met = variants.withColumn("hub", F.min("print").over(Window.partitionBy("variant")))
    links = met.where("print <> hub").select("print", "hub").distinct()
    return links.where(F.bit_count(F.col("print").bitwiseXOR(F.col("hub"))) <= distance)


def near_duplicate_groups(
    df: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The key, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest key that links lead to. Texts are compared
    in lower case (A-Z) by shingles of ``words`` words. Null, empty and blank
    texts all have fingerprint zero, so they form one group. Rows without a key
    take part, but name a group only if nothing else is in it. Repeated rows come
    back as often as they are given, other columns are ignored, and an empty
    table gives an empty result.
    """
    prints = materialize(
        map_texts(df, lambda texts: {"print": [fingerprint(t, words) for t in texts]}, "print long", id_column, text_column),
        "fingerprints",
    )
    distinct = prints.groupBy("print").agg(F.min(id_column).alias("first_id"), parts_used(id_column).alias("used"))
    members = connected_components(near_links(prints.select("print").distinct(), distance)).withColumnRenamed("node", "print")
    linked = members.join(distinct, "print")
    first = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    groups = distinct.join(members, "print", "left").join(first, "component", "left")
    groups = groups.select("print", F.coalesce("linked_id", "first_id").alias("component_id"), each_part("used").alias("part"))
    return prints.withColumn("part", part_of(id_column)).join(groups, ["print", "part"]).select(
        id_column, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
