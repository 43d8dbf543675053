r"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are its
context, and only that reply is trainable. Turns are written between control
strings. The same strings inside a text, and those of other common chat
formats, get a backslash after their first character (``<|im_end|>`` becomes
``<\|im_end|>``), so that no tokenizer takes them for control tokens;
``read_turns`` and ``read_text`` undo that exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Control strings, with any number of backslashes after the first character.
_CONTROL = r"([<\[])(\\*)(/?s>|/?SYS>>|\|[A-Za-z0-9_ -]+\|>|/?INST\])"


def _written(text: Column) -> Column:
    """``text`` with one more backslash in every control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def read_text(written: Column) -> Column:
    """The text that was written: one backslash less in every control string."""
    return F.regexp_replace(written, _CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _written_role(role: Column) -> Column:
    """A role on one line: a dash follows every backslash and line ends are spelled out, then control strings are broken."""
    return _written(F.replace(F.replace(role, F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n")))


def _read_role(written: Column) -> Column:
    return F.replace(F.replace(read_text(written), F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(
            _read_role(F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            read_text(F.substring(part, line + 1, F.length(part))).alias("text"),
        )

    return F.transform(turns, turn)


def chat_examples(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    target: str = "assistant",
) -> DataFrame:
    """One example for every ``target`` turn of each conversation.

    Columns: the conversation's key; ``position``, the target's place from 0;
    ``formatted``; and ``loss_start`` and ``loss_end``, the code points of
    ``formatted`` that are trainable, the reply alone. If a conversation does
    not end with a target, one more example holds all its turns, with nothing
    to train, so that the output has every turn.

    Turns are ordered by ``turn``, equal ones by role and text, null ones first.
    Null roles and texts count as empty, repeated rows as turns of their own;
    other columns are ignored, and an empty table gives an empty result. An
    example is one row, so a conversation must fit into a row.
    """
    role_text = F.coalesce(F.col(role), F.lit(""))
    written = F.concat(F.lit(START), _written_role(role_text), F.lit("\n"))
    body = _written(F.coalesce(F.col(text), F.lit("")))
    turns = df.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.concat(written, body, F.lit(END)).alias("piece"),
            (role_text == target).alias("target"),
            F.length(body).alias("length"),
        ).alias("turn"),
    )
    whole = turns.groupBy(conversation).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    places = F.filter(
        F.transform("turns", lambda t, i: F.struct(i.alias("at"), t["target"].alias("target"), t["length"].alias("length"))),
        lambda p: p["target"] | (p["at"] == F.size("turns") - 1),
    )
    examples = whole.select(conversation, "turns", F.explode(places).alias("place"))
    pieces = F.transform(F.slice("turns", F.lit(1), F.col("place.at") + 1), lambda t: t["piece"])
    examples = examples.select(conversation, "place", F.array_join(pieces, "").alias("formatted"))
    end = F.length("formatted") - F.when(F.col("place.target"), len(END)).otherwise(0)
    return examples.select(
        conversation,
        F.col("place.at").alias("position"),
        "formatted",
        (end - F.when(F.col("place.target"), F.col("place.length")).otherwise(0)).alias("loss_start"),
        end.alias("loss_end"),
    )
