"""Token counts of whole texts, exactly as the tokenizer library gives them.

Texts are encoded in batches inside Arrow functions that return lengths only.
A text is first cut at boundaries that no token crosses: a space that follows
a character other than white space. Byte-level BPE splits a text there before
it merges anything, so the counts of the pieces add up to the count of the
text. The same short pieces come back again and again, so each Python worker
remembers the counts of the pieces it has encoded lately, and the library sees
only new ones.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.batches import BATCH_BYTES, map_texts

#: Characters of text that are cut into pieces at once; longer texts are taken in parts.
PART_CHARS = 1 << 20
#: Pieces remembered by one worker before it starts afresh.
REMEMBERED = 800_000
#: Marks a piece that ends in white space, so that the space after it is no boundary.
UNSAFE = -(1 << 50)

_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` cut into parts of about ``size`` characters at boundaries that no token crosses."""
    out, start = [], 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if not cut:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    out.append(text[start:])
    return out


class TokenCounter:
    """Counts tokens with one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, int] = {}

    def encode_lengths(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Count the given pieces, each with the space before it."""
        order = list(words)
        self._known.update(zip(order, self.encode_lengths([" " + w for w in order])))
        for w in order:
            if not w or w[-1].isspace():
                self._known[w] = UNSAFE

    def count(self, texts: list[str]) -> list[int]:
        totals = [0] * len(texts)
        split: list[tuple[int, str, list[str]]] = []
        for i, text in enumerate(texts):
            for part in parts(text):
                split.append((i, part, part.split(" ")))
        words = {w for _, _, pieces in split for w in islice(pieces, 1, None)}
        new = words - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, words
        self._learn(new)
        known = self._known
        firsts = self.encode_lengths([pieces[0] for _, _, pieces in split])
        for (i, part, pieces), first in zip(split, firsts):
            rest = sum(map(known.__getitem__, islice(pieces, 1, None)))
            totals[i] += first + rest if rest >= 0 else sum(self.encode_lengths(_BOUNDARY.split(part)))
        return totals


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    return TokenCounter(path)


def count_tokens(
    df: DataFrame, tokenizer: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The key, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every text.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, readable on every worker. Null and empty texts have no bytes and
    no tokens. Repeated rows are counted each, other columns are ignored, and
    an empty table gives an empty result.
    """

    def lengths(texts: list[bytes | None]) -> dict[str, object]:
        counts = _counter(tokenizer).count([(t or b"").decode("utf-8", "replace") for t in texts])
        return {
            "n_bytes": [len(t or b"") for t in texts],
            "n_tokens": counts,
            "over_limit": [n > limit for n in counts],
        }

    fields = "n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(df, lengths, fields, id_column, text_column, slice_bytes=BATCH_BYTES)
