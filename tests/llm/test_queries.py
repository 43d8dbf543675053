"""The corpus queries over a folder of made-up tables, against plain versions of what they report."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
PIECES = [
    "cc", "by", "CC BY", "cc-by", "general", "public", "license", "GENERAL Public\nlicense", "all", "rights", "All rights reserved",
    "é", "naïve", "x1", "...", "(c)", "Apache", "</s>", "\x7f", "\x00", " ", "# $",
    # Made up: none of these is a real credential.
    "password: ", "Secret='", "api_key=", "apikey\"  :", "hunter2hunter2", "short", "AKIA" + "Q7" * 8, "AKIAQ7", "0123456789abcdef" * 2,
    "0123456789abcdef" * 3 + "g", "token=", "toKen = \"", "kX9vQ2mZr7Lp4TtB8wYc1NsE", "ſecret=abcdefgh1",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    made = ["".join(pick.choice(PIECES) + pick.choice([" ", " ", "", "\n", "-"]) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", *made, made[0], "All rights reserved " * 20_000]


@pytest.fixture(scope="module")
def folder(spark, documents, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(texts).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def results(query, spark, folder, texts):
    rows = sorted(query(spark, folder).collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    return zip(rows, (text or "" for text in texts))


def test_token_counts(spark, folder, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for row, text in results(queries.token_counts, spark, folder, texts):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)


def test_license_notices(spark, folder, texts):
    for row, text in results(queries.license_notices, spark, folder, texts):
        words = WORD.findall(lower(text))
        found = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i : i + len(p)]) == p]
        places, labels = [i for i, _ in found], {label for _, label in found}
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(labels))
        listed = row.labels.split(",") if row.labels else []
        assert labels <= set(listed) and listed == sorted(set(listed)) and 0 <= row.score <= 1


def matches(pattern, text):
    """Leftmost, non-overlapping matches of a pattern, found one after another."""
    at = 0
    while found := re.compile(pattern).search(text, at):
        yield found
        at = found.end()


def test_secrets(spark, folder, texts):
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in word) for word in ("password", "passwd", "secret", "token"))
    name += "|[aA][pP][iI]_?[kK][eE][yY]"
    assign = rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    seen = set()
    for row, text in results(queries.secrets, spark, folder, texts):
        spans = [(m.start(), 0, m.end()) for m in matches(assign, text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in matches("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in matches("[0-9a-f]+", text) if len(m[0]) >= 32]
        base = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))
        assert row.base_sha256 == digest(base)
        listed = row.spans.split(",") if row.spans else []
        assert [span for span in listed if not span.startswith("random:")] == base
        seen |= {span.split(":")[0] for span in listed}
    assert seen == {"assign", "access", "hex", "random"}


def test_quality_scores(spark, documents, tmp_path):
    pick = random.Random(4)
    good = lambda: " ".join(pick.choices(["the", "river", "runs", "slowly", "past", "an", "old", "mill", "and", "its", "garden."], k=90))
    bad = lambda: " ".join(pick.choices(["BUY", "$$$", "now!!!", "click", "###", "free"], k=90))
    texts = [good() if i % 2 else bad() for i in range(400)] + [None, ""]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))]
    # Labels of held-out documents are turned round: a model that learned from them would show it.
    labels = [(i, int(i % 2 == 1) ^ int(held[i])) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for row, _ in results(queries.quality_scores, spark, str(tmp_path), texts):
        assert row.held_out == held[row.doc_id] and 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
        assert row.doc_id >= 400 or row.predicted == row.doc_id % 2
