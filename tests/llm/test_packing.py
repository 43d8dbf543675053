from __future__ import annotations

import random
import weakref
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.packing import TextIds, best_two_fit, pack_documents
from tidemark.llm.secret_scan import load_ranks


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_sequences_are_filled_without_gaps(lengths):
    sequence, offset = best_two_fit(np.array(lengths, np.int64), 50)
    for number in set(sequence.tolist()):
        places = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == number))
        ends = np.cumsum([n for _, n in places])
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= 50


def test_two_replace_the_shortest_if_they_fit_more_tightly():
    # Greedy filling gives 6 + 3 with one place free; 6 + 2 + 2 has none.
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_few_sequences_are_needed():
    pick = random.Random(2)
    lengths = np.array([min(int(pick.lognormvariate(6, 1)) + 1, 4096) for _ in range(5000)])
    sequence, _ = best_two_fit(lengths, 4096)
    assert sequence.max() + 1 <= lengths.sum() / 4096 * 1.002 + 1


def test_a_worker_lets_go_of_what_earlier_operators_loaded(tokenizer):
    earlier = weakref.ref(packing._text_ids(tokenizer("word_bpe_49k.json")))
    assert packing._text_ids(tokenizer("word_bpe_49k.json")) is earlier()
    load_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    assert earlier() is None


def test_ids_equal_the_library(tokenizer, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "REMEMBERED", 4)
    path = tokenizer("word_bpe_49k.json")
    words, library = TextIds(path), Tokenizer.from_file(path)

    marks = "\u0308\u030a\u030c\u0323\u0331"  # some compose with small letters only
    letters = "abAB1'sé́ÀßİΣ.!_ \n\t\x1c\x85 <|>endoftxHTWYJ" + marks

    @settings(max_examples=400, deadline=None)
    @example([capital + mark for capital in "HJTWY" for mark in marks] + ["I\u033b\u0307"])
    @given(st.lists(st.text(st.sampled_from(letters), max_size=30), max_size=4))
    def check(texts):
        expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [found.tolist() for found in words.encode(pa.array(texts, pa.string()))] == expected

    check()


@pytest.mark.parametrize("group", [5, 40_000])
def test_pieces_give_the_documents_back(documents, tokenizer, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP", group)
    path = tokenizer("word_bpe_49k.json")
    texts = [None, "", "One two <|endoftext|>", "word " * 70, *(f"text number {i} " * (i % 9) for i in range(40))]
    rows = pack_documents(documents(texts), path, capacity=32, end_id=1).collect()
    library = Tokenizer.from_file(path)
    read = {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(read.get(row.doc_id, [])) and row.length == len(ids) <= 32
        assert row.ids_crc32 == zlib.crc32(row.ids)
        read.setdefault(row.doc_id, []).extend(ids)
    assert read == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 32
