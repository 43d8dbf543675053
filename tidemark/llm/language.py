"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes, with counts of
the byte that follows. A byte is coded in the longest context that has seen it;
each longer context charges an escape. The counts are frozen after training, so
the code length of a text is exact and does not depend on other texts. The
language whose statistics code a text in the fewest bits is its language.

All languages share one tree, so a text is walked once, by array look-ups, and
only the code lengths are summed per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts, use_small_batches

#: Bytes in a context and the byte it predicts.
DEPTH = 4
#: Labelled documents that each language is learned from, about.
SAMPLE = 1500
UNDETERMINED = "und"
#: Text that is walked at once.
PART_BYTES = 1 << 20

_PAD = b"\n" * (DEPTH - 1)
_LETTER = regex.compile(r"\p{L}")


def letters(texts: list[bytes | None]) -> dict[str, object]:
    """Whether each text has any letter."""
    return {"lettered": [bool(text and _LETTER.search(text.decode("utf-8", "replace"))) for text in texts]}


def _parts(texts: list[bytes]) -> Iterator[list[tuple[int, bytes, bytes]]]:
    """The texts as (text number, three bytes before, bytes) in lists of bounded size; long texts are cut."""
    out, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PART_BYTES):
            part = text[at : at + PART_BYTES]
            if size + len(part) > PART_BYTES and out:
                yield out
                out, size = [], 0
            out.append((i, text[at - len(_PAD) : at] if at else _PAD, part))
            size += len(part)
    if out:
        yield out


def _low(length: int) -> int:
    """The bits of the last ``length`` bytes of a run."""
    return (1 << 8 * length) - 1


def _grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``DEPTH`` bytes that ends in the text, as a number, and how often it occurs."""
    data = np.frombuffer(_PAD + text, np.uint8).astype(np.int64)
    codes = np.zeros(len(text), np.int64)
    for i in range(DEPTH):
        codes = codes << 8 | data[i : i + len(text)]
    return np.unique(codes, return_counts=True)


class ContextTrees:
    """Frozen statistics of several languages, from counts of byte runs in each."""

    def __init__(self, languages: list[str], counts: list[tuple[int, str, int]]):
        self.languages = languages
        column = {language: i for i, language in enumerate(languages)}
        runs = np.array([run for run, _, _ in counts], np.int64)
        owner = np.array([column[language] for _, language, _ in counts], np.int64)
        times = np.array([n for _, _, n in counts], np.float64)
        #: For run length 1 to DEPTH: the known runs, in order.
        self.runs: list[np.ndarray] = []
        known = np.unique(runs)
        for length in range(DEPTH, 0, -1):
            self.runs.insert(0, known)
            known = np.unique(np.concatenate([known >> 8, known & _low(length - 1)]))
        #: For run length 1 to DEPTH, by run and language: the bits of the run's last byte after the others.
        self.bits: list[np.ndarray] = []
        #: For run length 1 to DEPTH, by number of the context and language: the bits to leave it.
        self.escapes: list[np.ndarray] = []
        shorter_runs, shorter_bits = np.zeros(1, np.int64), np.full((1, len(languages)), 8.0)
        contexts = np.zeros(1, np.int64)
        for length, known in enumerate(self.runs, 1):
            seen = np.zeros((len(known), len(languages)))
            np.add.at(seen, (np.searchsorted(known, runs & _low(length)), owner), times)
            context = np.searchsorted(contexts, known >> 8)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(kinds > 0, -np.log2(kinds / (total + kinds)), 0.0)
                own = -np.log2(seen / (total + kinds)[context])
            back_off = escape[context] + shorter_bits[np.searchsorted(shorter_runs, known & _low(length - 1))]
            self.bits.append(np.where(seen > 0, own, back_off))
            # Number 0 stands for an unknown context, which costs nothing to leave; the empty one is always known.
            self.escapes.append(escape if length == 1 else np.concatenate([np.zeros((1, len(languages))), escape]))
            shorter_runs, shorter_bits = known, self.bits[-1]
            contexts = known

    @cached_property
    def _next(self) -> list[np.ndarray]:
        """For run length k: from the number of a run of k - 1 bytes and the next byte to that of the longer run."""
        tables = []
        for length, known in enumerate(self.runs, 1):
            contexts = self.runs[length - 2] if length > 1 else np.zeros(0, np.int64)
            table = np.zeros((len(contexts) + 1, 256), np.int32)
            row = np.searchsorted(contexts, known >> 8) + 1 if length > 1 else np.zeros(len(known), np.int64)
            table[row, known & 255] = np.arange(1, len(known) + 1)
            tables.append(table.reshape(-1))
        return tables

    @cached_property
    def _bits(self) -> tuple[np.ndarray, list[int]]:
        """By language, the bits of the runs of all lengths in one row, and where each length begins."""
        unknown = np.full((1, len(self.languages)), 8.0)
        sizes = [len(bits) for bits in self.bits]
        return np.concatenate([unknown, *self.bits]).T.copy(), [1 + sum(sizes[:i]) for i in range(DEPTH)]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """The bits that each text takes in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for parts in _parts(texts):
            np.add.at(out, [i for i, _, _ in parts], self._part_lengths([(before, part) for _, before, part in parts]))
        return out

    def _part_lengths(self, parts: list[tuple[bytes, bytes]]) -> np.ndarray:
        data = np.frombuffer(b"".join([piece for part in parts for piece in part]), np.uint8)
        ends = np.cumsum([len(_PAD) + len(part) for _, part in parts])
        starts = ends - [len(part) for _, part in parts]
        bits, begins = self._bits
        context = np.zeros(len(data), np.int32)
        place = np.zeros(len(data), np.int32)
        escaped = []
        for table, begin in zip(self._next, begins):
            run = table[(context.astype(np.int64) << 8) + data]
            place = np.where(run > 0, run + (begin - 1), place)
            at = np.flatnonzero(run == 0)
            escaped.append((at, context[at]))
            context = np.concatenate([[np.int32(0)], run[:-1]])
        out = np.empty((len(parts), len(self.languages)))
        for column in range(len(self.languages)):
            cost = bits[column][place]
            for escapes, (at, left) in zip(self.escapes, escaped):
                cost[at] += escapes[left, column]
            sums = np.concatenate([[0.0], np.cumsum(cost)])
            out[:, column] = sums[ends] - sums[starts]
        return out

    def predict(self, texts: list[bytes | None]) -> dict[str, object]:
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        lettered = [i for i, any_letter in enumerate(letters(texts)["lettered"]) if any_letter]
        if lettered and self.languages:
            lengths = self.code_lengths([texts[i] for i in lettered])
            fewest = lengths.min(axis=1, keepdims=True)
            share = 1 / np.exp2(np.maximum(fewest - lengths, -1000)).sum(axis=1)
            for i, best, score in zip(lettered, lengths.argmin(axis=1).tolist(), share.tolist()):
                found[i], scores[i] = self.languages[best], score
        return {"lang_pred": found, "score": scores}


def learn_languages(
    df: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> ContextTrees:
    """Context trees from about ``sample`` whole documents of each language, or all if fewer, chosen by a hash of the key."""
    use_small_batches(df.sparkSession)
    labelled = df.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang")).where("lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.least(F.lit(1.0), F.lit(sample) / F.col("documents"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)
    # One row per language.
    chosen = labelled.join(F.broadcast(sizes), "lang").where(drawn).select("id").distinct()
    texts = df.select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).cast("binary").alias("text")
    )
    # About ``sample`` keys for each language: small enough for every worker.
    texts = texts.where("lang is not null and text is not null").join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, times = _grams(text)
                yield pa.RecordBatch.from_pydict({"run": codes, "lang": pa.repeat(language, len(codes)), "times": times})

    counts = texts.mapInArrow(run, "run long, lang string, times long").groupBy("run", "lang").agg(F.sum("times"))
    rows = [tuple(row) for row in counts.collect()]
    return ContextTrees(sorted({language for _, language, _ in rows}), rows)


def identify_languages(df: DataFrame, trees: ContextTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` of every text.

    ``score`` is the chance of that language if all were equally likely before
    the text was read. Null texts and texts without a letter are ``und`` with
    score 0, as is every text if no language was learned. Ties go to the first
    language in order. Repeated rows are judged each, other columns are
    ignored, and an empty table gives an empty result.
    """
    return map_texts(df, trees.predict, "lang_pred string, score double", id_column, text_column)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its key. A null key is not."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))
