"""How two tokenizers cut the same texts, and which of their tokens go together.

The first tokenizer is a byte-level BPE, the second a piece model with byte
fallback. Both encode each whole text, and every token is known by its bytes. A
byte position where tokens of both end closes a *group*; the tokens of a group
are linked, each of the one side with each of the other.

Words come back again and again, so each is aligned only once for a few megabytes
of text. Shared ends before a token that starts with a space, on both sides, cut
the texts into windows, about one for each word. Windows with the same ids on
both sides have the same groups, which are found for one of them and kept for all.

How many documents hold a pair linked is counted over the whole corpus in two
steps. Workers write one row for each few megabytes of text, with the distinct
pairs in it and how often each document has them. Spark sums the pairs of these
rows, hands the sums back to the rows that hold them, and each row then adds up
its documents. What is shuffled are the distinct pairs of megabytes of text, not
the links of each document.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.batches import byte_slices, use_small_batches
from tidemark.llm.secret_scan import load_ranks
from tidemark.session import materialize

#: Bytes of text whose pairs are counted in one row.
CHUNK_BYTES = 2 << 20
#: Such rows in one file, which a task may hold at once.
CHUNKS_PER_FILE = 8
#: Characters that the piece model sees at once, as it keeps much more than the ids meanwhile.
ENCODED_CHARS = 1 << 18
#: Longer texts are encoded in parts of about so many characters.
PART_CHARS = 1 << 18
#: Groups with more links than this list each different pair once.
LISTED_LINKS = 64

#: A space between other characters: tokens of neither kind reach across it.
_BOUNDARY = re.compile(r"(?<=\S) (?=[\s\S])")
_NONE = np.zeros(0, np.uint32)
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Groups(NamedTuple):
    """The groups of some windows: for each window its groups as text, and how many groups, links and pairs it has."""

    texts: list[str]
    n_groups: np.ndarray
    n_links: np.ndarray
    n_pairs: np.ndarray
    #: The pairs of all windows in turn, ids packed in one number, and how often each is linked.
    pairs: np.ndarray
    times: np.ndarray


def spaced_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` with a space before it, cut before spaces into parts of about ``size`` characters.

    Every part starts with a space.
    """
    out, start, text = [], 0, " " + text
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class Aligner:
    """Encodes texts with both tokenizers and finds the groups that their tokens form."""

    def __init__(self, ranks: str, pieces: str) -> None:
        self._first = load_ranks(ranks)
        self._second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        bytes_a = [self._first.decode_single_token_bytes(i) for i in range(self._first.n_vocab)]
        self._bytes_b = [self._piece(i) for i in range(self._second.get_piece_size())]
        sides = bytes_a, self._bytes_b
        self._sizes = [np.array([len(b) for b in side]) for side in sides]
        self._spaced = [np.array([b[:1] == b" " for b in side]) for side in sides]
        self._marks = [np.random.default_rng(i).integers(0, 1 << 63, len(side), np.uint64) for i, side in enumerate(sides)]
        #: Ids as they are written within a group and at the end of their side of it.
        self._written = [f"{i}{mark}" for side, last in zip(sides, "|;") for mark in (",", last) for i in range(len(side))]
        self._widths = np.array([len(w) for w in self._written])

    def _piece(self, i: int) -> bytes:
        piece = self._second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The token ids of both sides; none for texts that are null, empty or not given back by both."""
        split = [spaced_parts(t.decode("utf-8", "replace")) if t else [] for t in texts]
        second = self._encode_pieces([part[1:] for part in chain.from_iterable(split)])
        out = []
        for text, parts in zip(texts, split):
            a = np.concatenate([_NONE, *(self._first.encode_to_numpy(part, disallowed_special=()) for part in parts)])
            ids = list(chain.from_iterable(next(second) for _ in parts))
            whole = b" " + (text or b"")
            # The first side gives back any text; one that was no valid UTF-8 differs by now on both sides.
            same = b"".join(map(self._bytes_b.__getitem__, ids)) == whole and self._sizes[0][a].sum() == len(whole)
            out.append((a, np.array(ids, np.uint32)) if same else (_NONE, _NONE))
        return out

    def _encode_pieces(self, parts: list[str]) -> Iterator[list[int]]:
        start = size = 0
        for stop, part in enumerate(parts, 1):
            size += len(part)
            if size >= ENCODED_CHARS or stop == len(parts):
                yield from self._second.encode(parts[start:stop], num_threads=1)
                start, size = stop, 0

    def windows_of(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> tuple[Groups, np.ndarray, np.ndarray]:
        """The groups of the different windows of some texts, which of these follow each other, and where each text ends."""
        ids = [np.concatenate([_NONE, *(text[side] for text in encoded)]) for side in (0, 1)]
        if not len(ids[0]):
            return Groups([], *[np.zeros(0, np.int64)] * 5), np.zeros(0, np.int64), np.zeros(len(encoded), np.int64)
        # Both sides of a text start with a space, so texts are cut from each other as words are.
        marked = [np.flatnonzero(spaced[side]) for spaced, side in zip(self._spaced, ids)]
        starts = []
        for sizes, side, at in zip(self._sizes, ids, marked):
            size = sizes[side]
            starts.append((np.cumsum(size) - size)[at])
        cuts = [np.append(at[found], len(side)) for at, found, side in zip(marked, shared(*starts), ids)]
        first, order = self._different(ids, cuts)
        text_ends = np.searchsorted(cuts[0], np.cumsum([len(a) for a, _ in encoded]))
        return self._align(*(pick_runs(side, cut[first], cut[first + 1]) for side, cut in zip(ids, cuts))), order, text_ends

    def _different(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """A window for each different pair of id runs, and which of them each window equals."""
        places = [np.arange(len(side)) - np.repeat(cut[:-1], np.diff(cut)) for side, cut in zip(ids, cuts)]
        keys = np.zeros(len(cuts[0]) - 1, np.uint64)
        for marks, side, cut, place in zip(self._marks, ids, cuts, places):
            keys += np.add.reduceat(marks[side] * (2 * place + 1).astype(np.uint64), cut[:-1])
        _, first, order = np.unique(keys, return_index=True, return_inverse=True)
        differs = np.zeros(len(keys), bool)  # from the first window of its key: all ids are compared
        for side, cut, place in zip(ids, cuts, places):
            length, like = np.diff(cut), first[order]
            other = np.minimum(np.repeat(cut[like], length) + place, len(side) - 1)
            differs |= (length != length[like]) | np.logical_or.reduceat(side != side[other], cut[:-1])
        alone = np.flatnonzero(differs)
        order[alone] = len(first) + np.arange(len(alone))
        return np.append(first, alone), order

    def _align(self, runs_a: tuple[np.ndarray, np.ndarray], runs_b: tuple[np.ndarray, np.ndarray]) -> Groups:
        """The groups of windows that are given as the runs of ids on both sides, with the ends of the runs."""
        (a, ends), (b, _) = runs_a, runs_b
        last_a, last_b = shared(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]))
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        until = np.searchsorted(last_a, ends - 1) + 1  # groups up to the end of each window

        # The ids of each group in turn, first side first, each with the mark that follows it.
        codes = np.empty(len(a) + len(b), np.int64)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)
        codes[at_a], codes[at_b] = a, b + np.int64(2 * len(self._sizes[0]))
        codes[at_a[last_a]] += len(self._sizes[0])
        codes[at_b[last_b]] += len(self._sizes[1])
        text = "".join(map(self._written.__getitem__, codes.tolist()))
        stops = np.cumsum(self._widths[codes])[at_b[last_b[until - 1]]].tolist()
        texts = [text[start : stop - 1] for start, stop in zip([0, *stops], stops)]

        links = n_a * n_b
        listed = {}  # large groups: their different pairs, each with its occurrences
        for g in np.flatnonzero(links > LISTED_LINKS).tolist():
            own = (np.unique(side[last - n + 1 : last + 1], return_counts=True) for side, last, n in ((a, last_a[g], n_a[g]), (b, last_b[g], n_b[g])))
            (x, times_x), (y, times_y) = own
            listed[g] = (x.astype(np.int64)[:, None] << 32 | y).ravel(), np.outer(times_x, times_y).ravel()
        entries = links.copy()
        entries[list(listed)] = [len(pairs) for pairs, _ in listed.values()]
        entry_ends = np.cumsum(entries)
        group = np.repeat(np.arange(len(entries)), entries)
        k = np.arange(len(group)) - (entry_ends - entries)[group]
        x, y = (last_a - n_a + 1)[group] + k // n_b[group], (last_b - n_b + 1)[group] + k % n_b[group]
        pairs = a[np.minimum(x, len(a) - 1)].astype(np.int64) << 32 | b[y]
        times = np.ones(len(pairs), np.int64)
        for g, found in listed.items():
            pairs[entry_ends[g] - entries[g] : entry_ends[g]], times[entry_ends[g] - entries[g] : entry_ends[g]] = found
        return Groups(texts, np.diff(until, prepend=0), sums(links, until), np.diff(entry_ends[until - 1], prepend=0), pairs, times)


def shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two ascending arrays share stand in each."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    found = np.flatnonzero(b[at] == a)
    return found, at[found]


def pick_runs(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given runs of ``values`` one after another, and where each ends."""
    ends = np.cumsum(stops - starts)
    return values[np.arange(ends[-1]) + np.repeat(stops - ends, stops - starts)], ends


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of the consecutive runs of ``values`` that end at ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


@lru_cache(maxsize=2)
def _aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(ranks, pieces)


def count_chunk(aligner: Aligner, texts: list[bytes | None]) -> dict[str, object]:
    """What one row tells of some texts: their groups, and their linked pairs with how often each text has them."""
    encoded = aligner.encode(texts)
    windows, place, ends = aligner.windows_of(encoded)
    n_groups, n_links = sums(windows.n_groups[place], ends), sums(windows.n_links[place], ends)
    written, starts = list(map(windows.texts.__getitem__, place.tolist())), [0, *ends.tolist()]
    listed = (";".join(written[a:b]) for a, b in zip(starts, starts[1:]))

    # All pairs of all windows in order of the texts, then one entry for each text and pair.
    lengths = windows.n_pairs[place]
    first = (np.cumsum(windows.n_pairs) - windows.n_pairs)[place]
    entry = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    pairs, pair = np.unique(windows.pairs, return_inverse=True)
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)), lengths)
    both, where = np.unique(text * max(1, len(pairs)) + pair[entry], return_inverse=True)
    linked = np.zeros(len(both), np.int64)
    np.add.at(linked, where, windows.times[entry])
    at = both % max(1, len(pairs))
    return {
        "sizes": np.array([[len(a) for a, _ in encoded], [len(b) for _, b in encoded], n_groups, n_links], np.int64).tobytes(),
        "digests": [sha256(groups.encode()).hexdigest() if groups else "" for groups in listed],
        "ends": np.searchsorted(both, np.arange(1, len(texts) + 1) * max(1, len(pairs))).astype(np.int64).tobytes(),
        "at": at.astype(np.int32).tobytes(),
        "linked": linked.tobytes(),
        "pairs": pairs,
        "documents": np.bincount(at, minlength=len(pairs)),
    }


def align_tokenizers(
    df: DataFrame, ranks: str, pieces: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers go together in each text, and how usual these links are in the corpus.

    ``ranks`` and ``pieces`` are the paths of a byte-level BPE's rank file and
    of a piece model that puts a space before a text, readable on every worker.
    One row for each input row: the key; ``n_a`` and ``n_b`` tokens; ``n_groups``;
    ``n_links``, the linked occurrences; ``n_best``, those of them whose pair is
    linked in as many documents as any pair of its first token; ``count_sum``,
    the documents holding each link's pair, added up; and ``groups_sha256`` of
    the groups written as ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that
    one tokenizer doesn't give back unchanged, have no tokens: zeros and an empty
    digest. Repeated rows count each, other columns are ignored, and an empty
    table gives an empty result.
    """
    use_small_batches(df.sparkSession)
    picked = df.select(F.col(id_column).alias("key"), F.col(text_column).cast("binary").alias("text"))
    key = picked.schema["key"].dataType
    made = T.StructType.fromDDL(
        "sizes binary, digests array<string>, ends binary, at binary, linked binary, pairs array<long>, documents array<long>"
    )
    chunk = T.StructType([T.StructField("chunk", T.StringType()), T.StructField("keys", T.ArrayType(key)), *made])
    arrow = to_arrow_schema(chunk)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces)
        for keys, texts in _regrouped(batches):
            row = {"chunk": uuid.uuid4().hex, "keys": keys, **count_chunk(aligner, texts)}
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in arrow], schema=arrow)

    chunks = materialize(picked.mapInArrow(count, chunk), "aligned", CHUNKS_PER_FILE)
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
    held = held.select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("token", F.shiftright("pair", 32))
    highest = totals.groupBy("token").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "token").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = held.join(judged, "pair").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("known")  # as many as the row has pairs
    )
    rows = chunks.drop("pairs", "documents").join(known, "chunk", "left")
    rows = rows.select("keys", "sizes", "digests", "ends", "at", "linked", "known.total", "known.best")
    fields = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    out = T.StructType([T.StructField(id_column, key), *T.StructType.fromDDL(fields)])
    arrow_out = to_arrow_schema(out)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, digests = (batch.column(name)[i].values for name in ("keys", "digests"))
                ends, linked = (np.frombuffer(batch.column(name)[i].as_py(), np.int64) for name in ("ends", "linked"))
                at = np.frombuffer(batch.column("at")[i].as_py(), np.int32)
                total, best = (batch.column(name)[i].values for name in ("total", "best"))
                total = total.to_numpy(zero_copy_only=False) if total is not None else np.zeros(0, np.int64)
                best = best.to_numpy(zero_copy_only=False) if best is not None else np.zeros(0, bool)
                sizes = np.frombuffer(batch.column("sizes")[i].as_py(), np.int64).reshape(len(_COUNTS), -1)
                columns = [*sizes, sums(linked * best[at], ends), sums(linked * total[at], ends)]
                arrays = [keys, *map(pa.array, columns), digests]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow_out)], schema=arrow_out)

    return rows.mapInArrow(finish, out)


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes | None]]]:
    """Keys and texts of a task's rows, about ``CHUNK_BYTES`` of text at a time, or one longer text."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for start, stop in byte_slices(batch.column(1), CHUNK_BYTES // 4):
            part = batch.slice(start, stop - start)
            keys += part.column(0).to_pylist()
            texts += part.column(1).to_pylist()
            size += part.column(1).nbytes
            if size >= CHUNK_BYTES or len(keys) >= 100_000:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts
