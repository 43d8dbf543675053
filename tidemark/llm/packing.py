"""Best-two-fit packing of documents into training sequences of bounded length.

1. Every document is encoded once; its ids, with an end mark, are cut into
   pieces only if they exceed a sequence. The pieces are written down, so later
   steps read no text.
2. Lengths alone are dealt into groups of bounded size, and each group is
   packed in one task: a sequence is filled greedily with the longest piece
   that fits; then its shortest piece gives way to two unpacked ones if they
   fill the widened gap more tightly.
3. The places are joined back to the pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.batches import BATCH_BYTES, byte_slices, held_alone, use_small_batches
from tidemark.session import materialize

#: Runs of letters or marks that one worker remembers; the older half goes first.
REMEMBERED = 250_000
#: Pieces packed by one task. More of them pack no tighter.
GROUP = 40_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: All ASCII marks but the apostrophe, which can begin a token with letters.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class TextIds:
    """The token ids of texts, from a tokenizer that drops white space and ignores case.

    Such a tokenizer never merges across white space, so the ids of a text are
    those of its words in a row. It also always separates letters from the marks
    behind them. Words of that form are encoded as two runs, which recur far more
    often than whole words do; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._runs: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self._spelled = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})

    def _run(self, run: str) -> bytes:
        """The ids of lower-case Latin letters, of marks, or of nothing."""
        ids = self._runs.get(run)
        if ids is None:
            if len(self._runs) >= REMEMBERED // 2:
                self._runs, self._older = {}, self._runs
            ids = self._older.get(run)
            if ids is None:
                spelled = run if run.isascii() else run.translate(self._spelled)
                ids = array("I", [t.id for t in self._model.tokenize(spelled)] if run else []).tobytes()
            self._runs[run] = ids
        return ids

    def _words(self, words: pa.StringArray) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        letters = pc.utf8_rtrim(words, _MARKS)
        plain = pc.match_substring_regex(letters, f"^[{_LATIN}]*$")
        found = list(map(self._run, pc.utf8_lower(pc.if_else(plain, letters, "")).to_pylist()))
        marked = pc.and_(plain, pc.not_equal(pc.binary_length(words), pc.binary_length(letters)))
        at = pc.indices_nonzero(marked)
        for i, word, length in zip(at.to_pylist(), words.take(at).to_pylist(), pc.utf8_length(letters.take(at)).to_pylist()):
            found[i] += self._run(word[length:])
        at = pc.indices_nonzero(pc.invert(plain))
        others = self._tokenizer.encode_batch_fast(words.take(at).to_pylist(), add_special_tokens=False)
        for i, encoded in zip(at.to_pylist(), others):
            found[i] = array("I", encoded.ids).tobytes()
        return found

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; each distinct word of the batch is encoded once."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "|>")).as_py():  # else special tokens, told by their case
            # The tokenizer composes letters and marks first, which can give others than small letters would.
            composing = pc.match_substring_regex(texts, r"[A-Z]\p{M}")
            texts = pc.if_else(composing, texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = self._words(words.dictionary)
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.array([len(k) // 4 for k in known], np.int32)
        at = words.indices.to_numpy()
        lengths = sizes[at] if len(at) else np.zeros(0, np.int32)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Every word's ids are copied from where the distinct word has them.
        shifts = (np.cumsum(sizes) - sizes)[at] - ends[:-1] if len(at) else lengths
        places = np.repeat(shifts, lengths)
        places += np.arange(ends[-1])
        all_ids = ids[places]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [all_ids[a:b] for a, b in zip(bounds, bounds[1:])]


@held_alone
def _text_ids(path: str) -> TextIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    return TextIds(path)


def encoded_pieces(
    df: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ids in pieces of at most ``capacity``.

    Columns: the key, ``row`` (unique to the input row), ``piece``, ``start``,
    ``length``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit numbers).
    """
    use_small_batches(df.sparkSession)
    picked = df.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    made = T.StructType.fromDDL("row long, piece int, start long, length long, ids_crc32 long, ids binary")
    out = T.StructType([picked.schema.fields[0], *made.fields])
    arrow = to_arrow_schema(out)
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = _text_ids(tokenizer), TaskContext.get().partitionId() << 33
        for batch in batches:
            for a, b in byte_slices(batch.column(1), BATCH_BYTES):
                source, rows = [], []
                for i, found in enumerate(encoder.encode(batch.column(1).slice(a, b - a))):
                    ids = np.concatenate([found, end]).tobytes()
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        source.append(a + i)
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                    row += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
                keys = batch.column(0).take(pa.array(source)).cast(arrow.field(0).type)
                yield pa.RecordBatch.from_arrays([keys, *columns], schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return picked.mapInArrow(run, out)


class _Stock:
    """Unpacked pieces by length; ``bits`` has a bit for every length in stock."""

    def __init__(self, lengths: np.ndarray):
        self.by_length: dict[int, list[int]] = {}
        for i, n in enumerate(lengths.tolist()):
            self.by_length.setdefault(n, []).append(i)
        self.bits = sum(1 << n for n in self.by_length)

    def longest(self, room: int) -> int:
        """The greatest length in stock of at most ``room``, or 0."""
        return max((self.bits & ((1 << (room + 1)) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> int:
        stack = self.by_length[length]
        piece = stack.pop()
        if not stack:
            self.bits ^= 1 << length
        return piece

    def put(self, length: int, piece: int) -> None:
        self.by_length[length].append(piece)
        self.bits |= 1 << length

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths in stock whose sum is greatest within ``room`` and more than ``above``."""
        best, found, first = above, None, self.longest(room - 1)
        while first and 2 * first > best:
            second = self.longest(min(first, room - first))
            if second == first and len(self.by_length[first]) < 2:
                second = self.longest(first - 1)
            if second and first + second > best:
                best, found = first + second, (first, second)
                if best == room:
                    break
            first = self.longest(first - 1)
        return found


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, none longer than ``capacity``."""
    stock = _Stock(lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while stock.bits:
        filled: list[tuple[int, int]] = []
        room = capacity
        while room and (length := stock.longest(room)):
            filled.append((length, stock.take(length)))
            room -= length
        # Lengths were taken in falling order, so the last one is the shortest.
        if room and (pair := stock.best_two(room + filled[-1][0], filled[-1][0])):
            shortest = filled.pop()
            filled += [(length, stock.take(length)) for length in pair]
            stock.put(*shortest)
        at = 0
        for length, piece in filled:
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def place_pieces(lengths: DataFrame, capacity: int) -> DataFrame:
    """``sequence_id`` and ``offset`` for every (row, piece, length)."""
    groups = -(-lengths.count() // GROUP) or 1
    schema = "row long, piece int, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            # A fixed order, so that a task that is run again packs the same way.
            table = pa.Table.from_batches(found).sort_by([("row", "ascending"), ("piece", "ascending")])
            sequence, offset = best_two_fit(table["length"].to_numpy(), capacity)
            numbers = (TaskContext.get().partitionId() << 33) + sequence
            yield from pa.table(
                {"row": table["row"], "piece": table["piece"], "sequence_id": numbers, "offset": offset}
            ).to_batches()

    return lengths.repartition(groups, "row", "piece").mapInArrow(run, schema)


def pack_documents(
    df: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` ids, one row per piece.

    Columns: those of ``encoded_pieces``, ``sequence_id`` and ``offset`` (its
    place there, without gaps). Grouping by ``sequence_id`` and joining ``ids``
    by ``offset`` gives the sequences. A null or empty text still has its end
    mark and is packed. Repeated rows are packed each, other columns are
    ignored, and an empty table gives an empty result.
    """
    pieces = materialize(encoded_pieces(df, tokenizer, capacity, end_id, id_column, text_column), "pieces")
    places = place_pieces(pieces.select("row", "piece", "length"), capacity)
    return pieces.join(places, ["row", "piece"])
