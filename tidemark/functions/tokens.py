"""Tokenising lines on the single space character, the way Java's ``split(" ")`` does.

Leading and inner empty tokens stay, trailing empty tokens are dropped, so an
empty line gives one empty token and a line of only spaces gives none. Tokens
are otherwise kept exactly: case, punctuation, tabs and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Array of the line's tokens; see the module docstring for the rule."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
