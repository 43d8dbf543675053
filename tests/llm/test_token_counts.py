from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import token_counts
from tidemark.llm.token_counts import TokenCounter, count_tokens, parts

TEXTS = [
    None, "", "Hello world", " two  spaces \n and\n a  line end \n", "it's we'll <|endoftext|> x<|endoftext|>",
    "tab\t here  and  there", "\x1c \x1d! a", "12 345 ½ é́ 漢字 😀", "trailing   ",
]


def expected(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(documents, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    rows = count_tokens(documents(TEXTS), path, limit=5).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == expected(path, TEXTS)
    assert [row.n_bytes for row in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [row.over_limit for row in rows] == [n > 5 for n in expected(path, TEXTS)]


def test_any_text(tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    counter = TokenCounter(path)

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab1'sé.! \n\t\x1c <|>endoftx"), max_size=30), max_size=4))
    def check(texts):
        assert counter.count(texts) == expected(path, texts)

    check()


def test_long_texts_are_cut_and_pieces_forgotten(tokenizer, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "REMEMBERED", 10)
    text = " ".join(f"word{i}," for i in range(3000)) + "x" * 5000
    assert "".join(parts(text, 100)) == text and len(parts(text, 100)) > 100
    monkeypatch.setattr(token_counts, "parts", lambda t: parts(t, 100))
    assert TokenCounter(path).count([text, text]) == 2 * expected(path, [text])
