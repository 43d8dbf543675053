"""The corpus queries: each applies one operator, with production settings, to its whole table.

Every function takes the session and the folder that holds the tables.
Tokenizer files are found in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.chat import chat_examples, read_text, read_turns
from tidemark.llm.decontamination import benchmark_overlap
from tidemark.llm.language import held_out, identify_languages, learn_languages
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.neighbours import index_vectors, nearest_neighbours
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_model import learn_quality, score_quality
from tidemark.llm.quality_rules import apply_rules, learn_rules
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.token_counts import count_tokens
from tidemark.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, marking those of over 512 tokens."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=4, distance=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The words and benchmark items that each document shares in runs of 13 words."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four in five of those with a known one."""
    documents = _table(spark, folder, "documents")
    trees = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    found = identify_languages(documents, trees)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by pattern, and where all of them lie."""
    found = scan_secrets(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    patterns = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the fixed limits."""
    documents = _table(spark, folder, "documents")
    found = apply_rules(documents, learn_rules(documents, _table(spark, folder, "labels")))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four in five documents."""
    documents, key = _table(spark, folder, "documents"), F.col("doc_id")
    model = learn_quality(documents, _table(spark, folder, "labels").where(~held_out(key)))
    found = score_quality(documents, model)
    return found.select("doc_id", held_out(key).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What each conversation's examples hold when they are read back: all turns, and what is trainable."""
    examples = chat_examples(conversations)
    reply = read_text(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "position").alias("formatted"),
        F.sort_array(F.collect_list(F.struct("position", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = read_turns(F.col("formatted"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return whole.select("conv_id", turns.alias("turns"), trained.alias("trained"), "formatted_chars").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases of every document: how many, where the first and last stand, and all labels."""
    found = scan_licenses(_table(spark, folder, "documents"))
    base = F.filter("phrases", lambda p: p["base"])
    places = F.transform(base, lambda p: p["word"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    label = lambda phrases: F.transform(phrases, lambda p: p["label"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(label(base)).alias("base_labels"),
        joined(F.concat(label(F.col("phrases")), "licenses")).alias("labels"), F.col("restriction").alias("score"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual their links are."""
    documents = _table(spark, folder, "documents")
    return align_tokenizers(documents, _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    index = materialize(index_vectors(_table(spark, folder, "embeddings")), "vector_index")
    return nearest_neighbours(index, index.where("id % 20 = 0"), k=20)
