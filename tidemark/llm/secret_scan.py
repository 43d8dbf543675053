"""Secrets in texts: credential patterns, and random strings told by their token efficiency.

Three patterns name what looks like a credential: a value assigned to a telling
name, a cloud access key, a long run of hexadecimal digits. Other keys follow no
pattern, but they are random, and a tokenizer's vocabulary, which was built from
natural text, has few long tokens for random characters: such a string takes a
token for every one or two characters, while words, paths and names take far
fewer. A key is often glued to words, as in a path or an assignment, and these
would hide it, so a string is also searched for random stretches between its
joints. Digests and identifiers are random without being secret, so whatever has
the shape of one is left out of this test, wherever it stands.
"""

from __future__ import annotations

import base64
import re

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import held_alone, map_texts, text_result

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings long enough to be a key, with at least one digit and one letter.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
#: UUIDs and digests between joints: hexadecimal ones, and those in base64 after the name of their algorithm.
_KNOWN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        [0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}(?![A-Za-z0-9])
        | (?:md5[-_=:/][A-Za-z0-9+/_-]{22}(?:==)?
            | sha-?1[-_=:/][A-Za-z0-9+/_-]{27}=?
            | sha-?224[-_=:/][A-Za-z0-9+/_-]{38}(?:==)?
            | sha-?256[-_=:/][A-Za-z0-9+/_-]{43}=?
            | sha-?384[-_=:/][A-Za-z0-9+/_-]{64}
            | sha-?512[-_=:/][A-Za-z0-9+/_-]{86}(?:==)?
        )(?![A-Za-z0-9+/_=-])
        | (?:[0-9a-f]{20,}|(?:md5|sha-?\d*)[-_=:/]?[0-9a-f]{12,})(?![A-Za-z0-9])
    )""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
#: What stands between the joints of a candidate.
_PART = re.compile(r"[A-Za-z0-9]+")
#: A random string has fewer characters per token than this.
RATIO = 2.0

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]


@held_alone
def load_ranks(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every credential pattern, in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _best_runs(scores: list[float]) -> list[tuple[int, int]]:
    """All maximal scoring runs of ``scores`` as (first, end), in linear time (Ruzzo and Tompa)."""
    runs: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, end, last run with a lower sum before
    total = 0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, at = i, len(runs) - 1
        while True:
            while at >= 0 and runs[at][0] >= before:
                at = runs[at][4]
            if at < 0 or runs[at][1] >= total:
                break
            before, _, first, _, lower = runs[at]
            del runs[at:]
            at = lower
        runs.append((before, total, first, i + 1, at))
    return [(first, end) for _, _, first, end, _ in runs]


def _random_parts(string: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where ``string`` is random: all of it, or else its random stretches between joints."""
    if len(string) < RATIO * len(encoding.encode_ordinary(string)):
        return [(0, len(string))]
    parts = list(_PART.finditer(string))
    runs = _best_runs([RATIO * len(encoding.encode_ordinary(part[0])) - len(part[0]) for part in parts])
    # One character joins a stretch to its neighbours; any further ones are its own.
    starts = [0, *(part.end() + 1 for part in parts)]
    ends = [*(part.start() - 1 for part in parts[1:]), len(string)]
    places = [(starts[first], ends[end - 1]) for first, end in runs]
    return [(a, b) for a, b in places if _CANDIDATE.match(string[a:b])]


def _blank(found: re.Match) -> str:
    return " " * len(found[0])


def random_spans(text: str, vocabulary: str, known: list[Span]) -> list[Span]:
    """Strings that take too many tokens for their length, outside the spans already ``known``."""
    if not _CANDIDATE.search(text):
        return []
    kept, at = [], 0
    for start, _, end in known:
        if end > at:
            kept += [text[at:start], " " * (end - max(at, start))]
            at = end
    rest = _KNOWN.sub(_blank, "".join([*kept, text[at:]]))
    return [
        (m.start() + a, 3, m.start() + b)
        for m in _CANDIDATE.finditer(rest)
        for a, b in _random_parts(m[0], load_ranks(vocabulary))
    ]


def secret_spans(text: str, vocabulary: str) -> list[Span]:
    known = pattern_spans(text)
    return sorted(known + random_spans(text, vocabulary, known))


def scan_secrets(df: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The key and ``spans`` of every text, an array of (start, kind, end) in order.

    ``vocabulary`` is the path of a tiktoken rank file, readable on every
    worker. Positions count code points, and ``end`` is exclusive. Null and
    empty texts have no spans. Repeated rows are scanned each, other columns
    are ignored, and an empty table gives an empty result.
    """

    def scan(texts: list[bytes | None]) -> dict[str, object]:
        found = [secret_spans((t or b"").decode("utf-8", "replace"), vocabulary) for t in texts]
        return {"spans": [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans] for spans in found]}

    return map_texts(df, scan, "spans array<struct<start: long, kind: string, end: long>>", id_column, text_column)


def redact(text: str, vocabulary: str, mask: str = "[secret]") -> str:
    """``text`` with every secret replaced; overlapping ones are replaced together."""
    out, at = [], 0
    for start, _, end in secret_spans(text, vocabulary):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(df: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``df`` with the secrets in its texts masked; all rows and all other columns stay as they are."""

    def masked(texts: list[bytes | None]) -> dict[str, object]:
        return {"text": [t if t is None else redact(t.decode("utf-8", "replace"), vocabulary) for t in texts]}

    return df.withColumn(text_column, text_result(F.col(text_column), masked, "text string")["text"])
