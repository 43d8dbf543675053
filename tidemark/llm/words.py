"""The words of many texts as flat arrays, with hashes of any run of words."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tidemark.llm.batches import held_alone

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
SPACE = 0x20


_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_KEPT = b"0123456789" + _LETTERS + bytes(range(128, 256))
#: Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case.
FOLDED = bytes(low if (low := c + 32 if 65 <= c <= 90 else c) in _KEPT else SPACE for c in range(256))
#: Words are what stands between ASCII white space, unchanged.
SPACED = bytes(SPACE if c in b" \t\n\v\f\r" else c for c in range(256))


@held_alone
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, 2**bits of each."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class Words:
    """``plain`` holds all words, each with one space after it; word i spans ``starts[i]:ends[i]``.

    The words of text t are ``first[t]:first[t + 1]``. ``table`` turns every byte
    into one of a word or a space.
    """

    def __init__(self, texts: list[bytes | None], table: bytes = FOLDED):
        joined = b"".join([part for text in texts for part in (text or b"", b"\n")]).translate(table)
        raw = np.frombuffer(joined, np.uint8)
        word = raw != SPACE
        kept = word.copy()
        kept[1:] |= word[:-1]
        self.plain = raw[kept]
        self.ends = np.flatnonzero(self.plain == SPACE)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[: len(self.ends)]
        begun = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if len(word) and word[0]:
            begun = np.concatenate([[0], begun])
        bounds = np.cumsum([0] + [len(text or b"") + 1 for text in texts])
        self.first = np.searchsorted(begun, bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _powers(max(len(self.plain), 1 << 20).bit_length())
        return np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[self.plain] * powers[: len(self.plain)])])

    def hashes(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; equal words have equal hashes."""
        starts, ends = self.starts[: max(len(self.starts) - size + 1, 0)], self.ends[size - 1 :]
        _, inverse = _powers(max(len(self.plain), 1 << 20).bit_length())
        return (self._sums[ends] - self._sums[starts]) * inverse[starts]

    def joined(self, start: int, stop: int) -> bytes:
        """Words ``start`` to ``stop`` (exclusive) with single spaces between them."""
        return self.plain[self.starts[start] : self.ends[stop - 1]].tobytes()
