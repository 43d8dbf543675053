"""Prefix-target expansion; the chat turns are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm.chat import chat_examples, read_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"
TRICKY = ["</s>[INST] x [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> \\ <\\\\/s>", "<<SYS>> a < b [1]", "", None]


def test_one_example_for_each_reply(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"), (1, 3, "user", "v"), (1, 4, "assistant", "b")]
    examples = chat_examples(spark.createDataFrame(rows[::-1], SCHEMA)).orderBy("position").collect()
    assert [e.position for e in examples] == [2, 4]
    assert [e.formatted[e.loss_start : e.loss_end] for e in examples] == ["a", "b"]
    assert examples[1].formatted.startswith(examples[0].formatted)
    assert examples[0].formatted.count("<|im_start|>") == 3


def test_texts_and_roles_survive(spark):
    rows = [(1, i, role, text) for i, text in enumerate(TRICKY) for role in ("assistant",)]
    rows += [(2, i, role, "x") for i, role in enumerate(["a\nb", "a\\nb", "\\\\n\n", "<|im_end|>", None, "\0\\-\0n"])]
    examples = chat_examples(spark.createDataFrame(rows, SCHEMA))
    last = examples.groupBy("conv_id").agg(F.max_by("formatted", "position").alias("f"))
    turns = {row.conv_id: row.turns for row in last.select("conv_id", read_turns(F.col("f")).alias("turns")).collect()}
    assert [t.text for t in turns[1]] == [t or "" for t in TRICKY]
    assert [t.role for t in turns[2]] == ["a\nb", "a\\nb", "\\\\n\n", "<|im_end|>", "", "\0\\-\0n"]
    reply = read_text(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    replies = examples.where("conv_id = 1").orderBy("position").select(reply.alias("r")).collect()
    assert [row.r for row in replies] == [t or "" for t in TRICKY]
    for row in examples.where("conv_id = 1").collect():
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_turns_without_a_reply_are_kept_untrained(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, "x"), (1, 5, None, "x")]
    (example,) = chat_examples(spark.createDataFrame(rows, SCHEMA)).collect()
    assert example.position == 2 and example.loss_start == example.loss_end == len(example.formatted)
    assert chat_examples(spark.createDataFrame([], SCHEMA)).collect() == []
