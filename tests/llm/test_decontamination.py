from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import decontamination
from tidemark.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    out = []
    for text in map(words, texts):
        hit, found = set(), set()
        for item, passage in items:
            passage = words(passage)
            size = min(window, len(passage))
            for a in range(len(passage) - size + 1 if size else 0):
                for b in range(len(text) - size + 1):
                    if text[b : b + size] == passage[a : a + size]:
                        hit |= set(range(b, b + size))
                        found.add("" if item is None else str(item))
        out.append((len(text), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(text)))
    return out


@pytest.mark.parametrize("bits", [16, 26])
def test_equals_comparison_of_all_windows(spark, documents, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "BITS", bits)  # with few, the bitmap lets many other shingles through
    pick = random.Random(bits)
    prose = lambda n: pick.choice([" ", ", ", "-"]).join(pick.choices(["a", "B", "c", "é", "1d"], k=n))
    items = [(i, prose(pick.randint(5, 20))) for i in range(10, 0, -1)]
    items += [(11, "a"), (12, "é é"), (13, None), (14, "?!"), (None, items[0][1]), (15, items[0][1])]
    texts = [prose(pick.randint(0, 60)) for _ in range(40)] + [None, "", items[0][1], "x " * 400 + items[1][1]]
    texts += [" ".join(["A", items[2][1], items[3][1]]), items[4][1][: len(items[4][1]) // 2], items[4][1][len(items[4][1]) // 2 :]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlap(documents(texts), benchmark, window=5).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows] == expected(texts, items, 5)


def test_empty_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = benchmark_overlap(documents(["a b", None]), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows] == [(2, 0, [], False), (0, 0, [], False)]


def test_exactly_the_share_is_contaminated(spark, documents):
    passage = " ".join(f"w{i}" for i in range(7))
    texts = [" ".join([passage] + ["x"] * more) for more in (132, 133, 134)]
    found = benchmark_overlap(documents(texts), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert [row.contaminated for row in found.orderBy("doc_id").collect()] == [True, True, False]


def jobs_of(spark, documents, items):
    """How many Spark jobs it takes to compare documents with ``items`` benchmark passages."""
    benchmark = spark.createDataFrame([(i, f"item {i} has words of its own") for i in range(items)], "item_id long, text string")
    group = f"benchmark of {items}"
    spark.sparkContext.setJobGroup(group, group)
    benchmark_overlap(documents(["a b"]), benchmark).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_passes_do_not_grow_with_the_benchmark(spark, documents):
    few = jobs_of(spark, documents, 10)
    assert jobs_of(spark, documents, 5000) <= few + 2  # joins differ by size, which can take a job more or less
