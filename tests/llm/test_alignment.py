"""Tokenizer alignment against a version that walks every text token by token."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.alignment import Aligner, align_tokenizers, spaced_parts

#: Made up for the test: odd spaces, scripts and control strings.
TEXTS = [
    None, "", " ", "Hello world, hello worlds", "Hello world, hello worlds", " two  spaces \n and\n a  line end \n",
    "<|endoftext|> and </s> are plain <0x41> text", "a literal ▁ mark", "naïve 漢字 😀 é́\ttabs", "xyzzy" * 50, "unbelievable " * 30,
    "\x00 nul", "the the the theatre",
]


def alphabet():
    """The bytes behind a byte-level vocabulary's characters: printable Latin-1 as it is, then the rest from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain(texts, path_a, path_b):
    """The contracted counts, from all tokens of all texts."""
    a_model, b_model = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a_model.encode_special_tokens = True
    to_bytes = alphabet()
    found, holders = [], defaultdict(set)
    for i, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        a = [(x, bytes(to_bytes[c] for c in a_model.id_to_token(x))) for x in a_model.encode(whole.decode(), add_special_tokens=False).ids]
        b = []
        for y in b_model.encode(text or ""):
            piece = b_model.id_to_piece(y)
            b.append((y, bytes([int(piece[3:5], 16)]) if b_model.is_byte(y) else piece.replace("▁", " ").encode()))
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            found.append((0, 0, [], []))
            continue
        groups, group, at_a, at_b, rest = [], ([], []), 0, 0, list(b)
        for x, token in a:
            group[0].append(x)
            at_a += len(token)
            while at_b < at_a and rest:
                y, piece = rest.pop(0)
                group[1].append(y)
                at_b += len(piece)
            if at_a == at_b:
                groups.append(group)
                group = ([], [])
        links = [(x, y) for own_a, own_b in groups for x in own_a for y in own_b]
        for link in links:
            holders[link].add(i)
        found.append((len(a), len(b), groups, links))
    count = {link: len(held) for link, held in holders.items()}
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    rows = []
    for n_a, n_b, groups, links in found:
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(listed.encode()).hexdigest() if groups else ""
        best = sum(count[link] == highest[link[0]] for link in links)
        rows.append((n_a, n_b, len(groups), len(links), best, sum(count[link] for link in links), digest))
    return rows


def test_equals_a_walk_over_all_tokens(documents, tokenizer):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    rows = align_tokenizers(documents(TEXTS).repartition(3), tokenizer("byte_bpe_50k.tiktoken"), paths[1]).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    assert [tuple(row)[1:] for row in rows] == plain(TEXTS, *paths)
    assert rows[0].groups_sha256 == "" and rows[7].n_a == 0 and rows[3].n_links > 0


def test_any_text_in_parts(tokenizer, monkeypatch):
    """Cutting before spaces and listing pairs once change nothing."""
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = Aligner(tokenizer("byte_bpe_50k.tiktoken"), paths[1])
    monkeypatch.setattr(alignment, "LISTED_LINKS", 2)

    @settings(max_examples=100, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab1'sé.! \n\t▁<0x41>漢"), max_size=40), min_size=1, max_size=4))
    def check(texts):
        monkeypatch.setattr(alignment, "spaced_parts", lambda t: spaced_parts(t, 5))
        encoded = aligner.encode([t.encode() for t in texts])
        windows, order, ends = aligner.windows_of(encoded)
        starts = [0, *ends.tolist()]
        expected = plain(texts, *paths)
        for (a, b), start, stop, row in zip(encoded, starts, starts[1:], expected):
            listed = ";".join(windows.texts[i] for i in order[start:stop])
            assert (len(a), len(b)) == row[:2]
            assert (windows.n_groups[order[start:stop]].sum(), windows.n_links[order[start:stop]].sum()) == row[2:4]
            assert (hashlib.sha256(listed.encode()).hexdigest() if listed else "") == row[-1]

    check()


def test_empty_table_and_other_columns(spark, documents, tokenizer):
    paths = tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model")
    assert align_tokenizers(documents([]), *paths).count() == 0
    odd = spark.createDataFrame([("k", "some text", 1, 2), (None, "some text", 3, 4), ("k", "some text", 5, 6)], "name string, body string, pair long, chunk long")
    rows = align_tokenizers(odd, *paths, id_column="name", text_column="body").collect()
    assert sorted((row.name or "", row.n_groups, row.count_sum) for row in rows) == [("", 2, 6), ("k", 2, 6), ("k", 2, 6)]


def test_a_file_holds_few_of_the_large_rows_in_between(spark, tokenizer, monkeypatch):
    written = []
    materialize = alignment.materialize
    monkeypatch.setattr(alignment, "materialize", lambda *given: written.append(materialize(*given)) or written[-1])
    rows = alignment.CHUNKS_PER_FILE * 100_000 + 1  # 100,000 empty texts fill one row
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")).coalesce(1)
    aligned = align_tokenizers(docs, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"))
    assert len(written[0].inputFiles()) == 2 and aligned.count() == rows
