"""The whole corpus pipeline; documents, benchmark and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def prose(seed, words=300):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ne", "ru", "so"], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture
def folder(spark, documents, tmp_path):
    def write(docs, items):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, documents, folder):
    passage = prose(100, 40)
    texts = [prose(1), prose(2), prose(1), None, "123 456", prose(3, 200) + " " + passage, prose(4) + " password: hunter2hunter2"]
    docs = documents(texts).withColumn("length", F.lit("an extra column"))
    unnamed = spark.createDataFrame([(None, prose(7), None, None, None, "an extra column")], docs.schema)
    path = folder(docs.union(docs.limit(2)).union(unnamed), [(1, passage)])
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns
        kept[name] = sorted(row.doc_id for row in docs.where("doc_id is not null").collect())
        assert docs.where("doc_id is null").count() == 1
    assert kept == {
        "language": [0, 0, 1, 1, 2, 5, 6], "near_duplicates": [0, 1, 5, 6], "decontamination": [0, 1, 6], "secrets": [0, 1, 6],
    }
    last = docs.where("doc_id = 6").first()
    assert last.text == prose(4) + " [secret]" and last.n_chars == len(last.text)
    packed = corpus_pipeline.run(spark, path).where("doc_id is not null").collect()
    assert sorted(row.doc_id for row in packed) == [0, 1, 6] and len({row.sequence_id for row in packed}) == 1


def kept_texts(stage, spark, rows, path):
    docs = spark.createDataFrame([(key, text, "en", "made-up", len(text)) for key, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return {(row.doc_id, row.text): row["count"] for row in stage(spark, docs, path).groupBy("doc_id", "text").count().collect()}


def test_documents_without_a_key_are_dropped_too(spark, documents, folder):
    passage = prose(100, 40)
    path = folder(documents([]), [(1, passage)])
    rows = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (3, prose(2))]
    assert kept_texts(corpus_pipeline.drop_near_duplicates, spark, rows, path) == {(None, prose(1)): 1, (3, prose(2)): 1}
    rows = [(None, passage), (None, prose(1))]
    assert kept_texts(corpus_pipeline.drop_contaminated, spark, rows, path) == {(None, prose(1)): 1}


def test_documents_that_share_a_key_are_judged_each(spark, documents, folder):
    passage = prose(100, 40)
    path = folder(documents([]), [(1, passage)])
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(2)), (1, passage)]
    kept = {(1, prose(1)): 1, (1, prose(2)): 1, (1, passage): 1}
    assert kept_texts(corpus_pipeline.drop_near_duplicates, spark, rows, path) == kept
    kept = {(1, prose(1)): 1, (1, prose(2)): 1, (2, prose(2)): 1}
    assert kept_texts(corpus_pipeline.drop_contaminated, spark, rows, path) == kept


def test_texts_without_letters_go_even_if_no_language_is_known(spark, documents):
    docs = documents([None, "", "123 456", "\u00e9 1", prose(1)], lang=None)
    assert sorted(row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [3, 4]


def test_missing_languages_are_named_by_the_text(spark, documents):
    known = [documents([f"{text} {i}" for i in range(20)], lang) for lang, text in (("xx", "kalomi neruso"), ("yy", "bu dwi gyfath"))]
    docs = known[0].union(known[1]).union(documents(["neruso kalomi", "gyfath dwi bu", "12"], None))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {row.text: row.lang for row in kept.where("text not rlike '[0-9]'").collect()} == {"neruso kalomi": "xx", "gyfath dwi bu": "yy"}
    assert kept.count() == 42


def test_each_text_is_identified_once(spark, documents, capsys):
    corpus_pipeline.keep_known_languages(spark, documents([prose(1), prose(2)]), "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_tables(spark, documents, folder):
    assert corpus_pipeline.run(spark, folder(documents([]), [])).collect() == []
