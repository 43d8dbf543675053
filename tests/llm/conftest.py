"""Tables for the corpus operators; every text in these tests is made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """The path of a tokenizer file by name, in the folder named by TOKENIZER_DIR."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts, with keys from 0."""

    def build(texts, lang="en"):
        rows = [(i, text, lang, "made-up", None if text is None else len(text)) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
