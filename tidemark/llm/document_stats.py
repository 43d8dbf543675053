"""Statistics of documents that tell prose from junk, and labelled samples of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.words import SPACED, Words

SYMBOLS = b"#*$%&|<>"

#: What ``features`` gives for each text, in order.
FEATURES = (
    "log_words",
    "word_length",
    "symbols_per_word",
    "duplicate_lines_per_word",
    "repeated_words",
    "distinct_words",
    "capitals",
    "digits",
    "punctuation",
    "sentence_ends_per_word",
    "longest_line_share",
)


def _of(chars: bytes) -> np.ndarray:
    found = np.zeros(256, np.uint8)
    found[list(chars)] = 1
    return found


_CLASSES = {
    "code_points": 1 - _of(bytes(range(0x80, 0xC0)) + b" "),
    "symbols": _of(SYMBOLS),
    "capitals": _of(bytes(range(65, 91))),
    "digits": _of(b"0123456789"),
    "punctuation": _of(b"!\"'(),-./:;=?@[\\]^_`{}~+"),
    "sentence_ends": _of(b".?!"),
}


def count_text(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts for each text; words are what stands between ASCII white space.

    ``duplicate_lines``: lines with a word that equal an earlier one.
    ``repeated_words``: words inside a run of three that stands twice or more in the text.
    """
    words = Words(texts, SPACED)
    bounds = np.concatenate([words.starts, [len(words.plain)]])[words.first]

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[at])

    found = {name: per_text(table[words.plain], bounds) for name, table in _CLASSES.items()}
    found["words"] = words.counts
    owner = words.text_of_word
    salt = owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    whole = owner[2:] == owner[:-2]
    runs = pd.Series((words.hashes(3) + salt[: len(whole)])[whole])
    covered = np.zeros(len(owner), np.uint8)
    begins = np.flatnonzero(whole)[runs.duplicated(keep=False).to_numpy()]
    for i in range(3):
        covered[begins + i] = 1
    found["repeated_words"] = per_text(covered, words.first)
    found["distinct_words"] = per_text(~pd.Series(words.hashes(1) + salt).duplicated().to_numpy(), words.first)
    lines = [[line for line in (text or b"").split(b"\n") if line.strip()] for text in texts]
    found["duplicate_lines"] = np.array([len(x) - len(set(x)) for x in lines], np.int64)
    found["longest_line"] = np.array([max(map(len, x), default=0) for x in lines], np.int64)
    return found


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a text without words has zeros."""
    words = np.maximum(counts["words"], 1)
    chars = np.maximum(counts["code_points"], 1)
    return np.column_stack(
        [
            np.log1p(counts["words"]),
            counts["code_points"] / words,
            counts["symbols"] / words,
            counts["duplicate_lines"] / words,
            counts["repeated_words"] / words,
            counts["distinct_words"] / words,
            counts["capitals"] / chars,
            counts["digits"] / chars,
            counts["punctuation"] / chars,
            counts["sentence_ends"] / words,
            counts["longest_line"] / (chars + words),
        ]
    )


def labelled_sample(
    df: DataFrame, labels: DataFrame, label: str, sample: int, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (0 or 1) of about ``sample`` documents, chosen by a hash of the key, or of all if fewer.

    Null labels are left out. If a key has several labels, the lowest counts.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(id_column).agg(F.min(label).cast("double").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
    # About ``sample`` keys and labels: small enough for every worker.
    texts = df.select(id_column, text_column).join(F.broadcast(chosen), id_column)
    found = map_texts(
        texts, lambda t: {"features": list(features(count_text(t)))}, "features array<double>", id_column, text_column, ("label",)
    )
    # The order of rows must not change what is learned.
    rows = sorted((row["label"], *row["features"]) for row in found.select("label", "features").collect())
    table = np.array(rows, np.float64).reshape(len(rows), len(FEATURES) + 1)
    return table[:, 1:], table[:, 0]
