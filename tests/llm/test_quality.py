from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidemark.llm.document_stats import FEATURES, count_text, features
from tidemark.llm.quality_model import AdditiveModel, learn_quality, score_quality
from tidemark.llm.quality_rules import MONOTONIC, BoostedTrees, apply_rules, learn_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) + pick.choice(["", "", "."]) for _ in range(words))


def junk(seed):
    return re.sub(" ", "### ", prose(seed)) if seed % 2 else " ".join(20 * prose(seed, 4).split())


def plain_counts(text):
    words = WORD.findall(text)
    runs = {}
    for i in range(len(words) - 2):
        runs.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(set(words)),
    ]


def test_counts_follow_their_definition():
    pick = random.Random(1)
    texts = ["".join(pick.choices(["a", "b", "é", "#", " ", "\n", "\x1c", "A1"], k=pick.randint(0, 60))) for _ in range(300)]
    texts += ["", "a b c a b c", "x\nx\n\n \n \nx", "a a a a"]
    counts = count_text([t.encode() for t in texts])
    names = ["words", "code_points", "symbols", "duplicate_lines", "repeated_words", "distinct_words"]
    assert np.column_stack([counts[name] for name in names]).tolist() == [plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def learned():
    values = features(count_text([(junk if i % 3 == 0 else prose)(i).encode() for i in range(600)]))
    labels = np.array([float(i % 3 > 0) for i in range(600)])
    return values, labels


def test_trees_keep_their_directions(learned):
    values, labels = learned
    trees = BoostedTrees(values[:400], labels[:400], [MONOTONIC.get(name, 0) for name in FEATURES])
    assert ((trees.score(values[400:]) >= 0.5) == labels[400:]).mean() > 0.97
    for name, direction in MONOTONIC.items():
        column = FEATURES.index(name)
        moved = np.repeat(values[:50], 30, axis=0)
        moved[:, column] = np.tile(np.linspace(0, values[:, column].max() * 1.1, 30), 50)
        assert (np.diff(trees.score(moved).reshape(50, 30)) * direction >= -1e-12).all()


def test_additive_model_finds_interactions():
    pick = np.random.default_rng(3)
    values = pick.random((4000, 4))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)  # no single column tells anything
    model = AdditiveModel(values[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(values[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9


def test_held_out_documents(spark, documents):
    texts = [(junk if i % 3 == 0 else prose)(i) for i in range(300)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(0, None)], "doc_id long, quality int")
    for row in score_quality(docs, learn_quality(docs, labels)).where("doc_id >= 200").collect():
        assert (row.score >= 0.5) == (row.doc_id % 3 > 0)
    for row in apply_rules(docs, learn_rules(docs, labels)).where("doc_id >= 200").collect():
        assert row.kept == (row.doc_id % 3 > 0)


def test_fixed_limits(spark, documents):
    docs = documents([None, prose(1, 49), prose(1, 50), "a b c " * 30])
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = apply_rules(docs, learn_rules(docs, none)).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [True, True, False, True]
    assert [row.kept for row in rows] == [False, False, True, False]
    assert {row.score for row in score_quality(docs, learn_quality(docs, none)).collect()} == {0.5}
