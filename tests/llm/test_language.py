from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language
from tidemark.llm.language import DEPTH, ContextTrees, identify_languages, learn_languages

STEMS = {"aa": ["ka", "lo", "mi"], "bb": ["ka", "ru", "sé"], "cc": ["mi", "xo", "sé"]}


def prose(lang, seed, words=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(STEMS[lang], k=pick.randint(1, 4))) for _ in range(words))


def plain_bits(samples, text):
    """Code length of ``text`` by the definition, byte by byte."""
    follows = Counter()
    for sample in samples:
        data = b"\n" * (DEPTH - 1) + sample
        for i in range(DEPTH - 1, len(data)):
            for k in range(DEPTH):
                follows[data[i - k : i], data[i]] += 1
    contexts = {}
    for (context, byte), n in follows.items():
        contexts.setdefault(context, {})[byte] = n
    data, bits = b"\n" * (DEPTH - 1) + text, 0.0
    for i in range(DEPTH - 1, len(data)):
        for k in range(DEPTH - 1, -1, -1):
            seen = contexts.get(data[i - k : i])
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / whole)
                break
            bits -= math.log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def trees_of(samples):
    counts = []
    for lang, texts in samples.items():
        total = Counter()
        for text in texts:
            total.update(dict(zip(*(x.tolist() for x in language._grams(text)))))
        counts += [(run, lang, n) for run, n in total.items()]
    return ContextTrees(sorted(samples), counts)


@pytest.mark.parametrize("part", [7, 1 << 20])
def test_code_lengths_follow_the_definition(monkeypatch, part):
    monkeypatch.setattr(language, "PART_BYTES", part)
    samples = {lang: [prose(lang, i).encode() for i in range(3)] for lang in STEMS}
    texts = [prose("aa", 9).encode(), b"zz 99 ka", b"q", prose("cc", 9, 3).encode(), b"\xff\x00ka"]
    expected = [[plain_bits(samples[lang], text) for lang in sorted(samples)] for text in texts]
    np.testing.assert_allclose(trees_of(samples).code_lengths(texts), expected)


def test_held_out_texts_are_recognised(spark):
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(40 * list(STEMS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = learn_languages(docs.where("doc_id < 90"), sample=20)
    found = identify_languages(docs.where("doc_id >= 90").drop("lang"), trees).collect()
    assert all(row.lang_pred == rows[row.doc_id][2] and row.score > 0.9 for row in found) and len(found) == 30


def test_undetermined(documents):
    docs = documents(["ka lo", None, "", "123 ½ !?", "́", "é"])
    found = identify_languages(docs, learn_languages(docs)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == ["en", "und", "und", "und", "und", "en"]
    nothing = identify_languages(docs, learn_languages(documents(["ka"], lang=None))).collect()
    assert {(row.lang_pred, row.score) for row in nothing} == {("und", 0.0)}
