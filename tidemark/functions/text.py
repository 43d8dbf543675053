"""Text helpers: year prefixes, rank labels, UTF-8 repair and strict number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release dates that mean "no date", matched exactly and case-sensitively.
UNKNOWN_RELEASE_DATE = "unknown"


def usable_release_date(date: Column) -> Column:
    """True for a release date that yields a year: not null, not 'unknown', 4+ code points."""
    return date.isNotNull() & (date != F.lit(UNKNOWN_RELEASE_DATE)) & (F.length(date) >= 4)


def year_prefix(date: Column) -> Column:
    """The first four code points of a release date, untrimmed ('Unknown' gives 'Unkn')."""
    return F.substring(date, 1, 4)


def rank_label(rank: Column) -> Column:
    """'No' followed by a zero-based rank: No0, No1, ..."""
    return F.concat(F.lit("No"), rank.cast("string"))


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, each maximal invalid subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def split_commas(line: Column) -> Column:
    """Fields of a line split on every comma, empty fields kept; quotes are ordinary."""
    return F.split(line, ",", -1)


def strict_long(text: Column) -> Column:
    """A decimal integer that fits 64 bits (optional leading minus, nothing else), else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """A decimal integer that fits 32 bits (optional leading minus, nothing else), else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
