"""What every per-document operator does with odd rows: one result for each row, whatever the table holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_overlap
from tidemark.llm.language import identify_languages, learn_languages
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_model import learn_quality, score_quality
from tidemark.llm.quality_rules import apply_rules, learn_rules
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.token_counts import count_tokens

LONG = "a long text, 12 of it\n" * 40_000
TEXTS = [None, "", " \n\t", "one two three", "one two three", "123 !!!", "\0\x1c  é́ 😀", LONG]


def benchmark(docs):
    return docs.sparkSession.createDataFrame([(1, "two three"), (2, None)], "item_id long, text string")


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


OPERATORS = {
    "tokens": lambda docs, file: count_tokens(docs, file("byte_bpe_50k.json")),
    "licenses": lambda docs, file: scan_licenses(docs),
    "languages": lambda docs, file: identify_languages(docs, learn_languages(docs)),
    "rules": lambda docs, file: apply_rules(docs, learn_rules(docs, labels(docs))),
    "quality": lambda docs, file: score_quality(docs, learn_quality(docs, labels(docs))),
    "duplicates": lambda docs, file: near_duplicate_groups(docs),
    "benchmark": lambda docs, file: benchmark_overlap(docs, benchmark(docs)),
    "secrets": lambda docs, file: scan_secrets(docs, file("byte_bpe_50k.tiktoken")),
    "packing": lambda docs, file: pack_documents(docs, file("word_bpe_49k.json"), capacity=1 << 20),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(documents, tokenizer, name):
    docs = documents(TEXTS)
    docs = docs.union(docs)  # every row twice
    docs = docs.union(docs.sparkSession.createDataFrame([(None, "no key", None, None, None)], docs.schema))
    for column in ("n_tokens", "score", "print", "length", "hits", "spans", "label", "id"):
        docs = docs.withColumn(column, F.lit("clashes with the operator's own names"))
    rows = OPERATORS[name](docs, tokenizer).collect()
    keys = [row["doc_id"] for row in rows]
    assert keys.count(None) == 1
    assert sorted(key for key in keys if key is not None) == sorted(2 * list(range(len(TEXTS))))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(documents, tokenizer, name):
    assert OPERATORS[name](documents([]), tokenizer).collect() == []
