"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it has kept, and all but the last return documents again, with the same
columns. ``run`` applies them to the ``documents`` table of a folder.

Null and empty texts have no letter and go in the first stage. Repeated rows
are one document and leave one row. Further columns are carried along. An empty
table passes through all stages and gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import text_result
from tidemark.llm.decontamination import benchmark_overlap
from tidemark.llm.language import UNDETERMINED, learn_languages, letters
from tidemark.llm.packing import pack_documents
from tidemark.llm.secret_scan import redact_secrets
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.session import materialize


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _identity() -> Column:
    """What tells documents apart: the key and the text, as keys may be missing or used twice. Those with a key come first."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, which have no letter, and name the language of those whose ``lang`` is missing."""
    trees = learn_languages(docs)
    if not trees.languages:  # no document says its language, so only letters can be told
        return docs.where(text_result(F.col("text"), letters, "lettered boolean")["lettered"])
    found = docs.withColumn("_found", text_result(F.col("text"), trees.predict, "lang_pred string, score double")["lang_pred"])
    return found.where(F.col("_found") != UNDETERMINED).withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key.

    One without a key stays only if no other in its group has one.
    """
    named = docs.withColumn("_identity", _identity())
    groups = near_duplicate_groups(named, words=4, distance=4, id_column="_identity")
    first = groups.where("_identity = component_id").select("_identity")
    return named.join(first, "_identity", "left_semi").dropDuplicates(["_identity"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the ``benchmark`` table, with or without a key."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    named = docs.withColumn("_identity", _identity())
    found = benchmark_overlap(named, benchmark, window=13, share=0.05, id_column="_identity")
    # Written first, so that Spark knows the size of the list when it plans the join.
    contaminated = materialize(found.where("contaminated").select("_identity"), "contaminated")
    return named.join(contaminated, "_identity", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in the texts; all documents stay."""
    masked = redact_secrets(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 4096."""
    packed = pack_documents(docs, _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of what the stages keep of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
