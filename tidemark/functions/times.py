"""Epoch-aligned window arithmetic on epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to the epoch, as event-time
windows are in stream processors. All arithmetic stays on 64-bit integers, so
no timestamp or time-zone conversion is involved. A time so far out that its
window's end does not fit 64 bits has no window: the end is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1,
    "millisecond": 1,
    "milliseconds": 1,
    "s": 1000,
    "sec": 1000,
    "second": 1000,
    "seconds": 1000,
    "min": 60_000,
    "minute": 60_000,
    "minutes": 60_000,
    "h": 3_600_000,
    "hour": 3_600_000,
    "hours": 3_600_000,
    "d": 86_400_000,
    "day": 86_400_000,
    "days": 86_400_000,
}

HOUR_MS = 3_600_000
_MAX_LONG = 2**63 - 1
#: Epoch seconds of the years 1 to 9999, which every date format and file path can hold.
_DATE_SECONDS = (-62_135_596_800, 253_402_300_799)


def duration_ms(value: int | str) -> int:
    """Milliseconds in a duration given as an integer (ms) or text like ``"60 minutes"``."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", value)
    if not match or match.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"not a duration: {value!r}")
    return int(match.group(1)) * _UNITS_MS[match.group(2).lower()]


def floor_to(ms: Column, step_ms: int) -> Column:
    """The largest multiple of ``step_ms`` not above ``ms`` (correct for negative times too)."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(step_ms)))


def tumbling_end(ms: Column, size_ms: int) -> Column:
    """Exclusive end of the epoch-aligned window of ``size_ms`` containing ``ms``."""
    return F.try_add(floor_to(ms, size_ms), F.lit(size_ms))


def sliding_ends(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the exclusive ends of every sliding window that contains ``ms``.

    A window starts at each multiple of ``slide_ms`` and lasts ``size_ms``; a time
    belongs to ``ceil(size / slide)`` windows (fewer when size is not a multiple).
    """
    last_start = floor_to(ms, slide_ms)
    reach = -(-size_ms // slide_ms) - 1
    ends = F.sequence(
        last_start - F.lit(reach * slide_ms) + F.lit(size_ms),
        last_start + F.lit(size_ms),
        F.lit(slide_ms).cast("bigint"),
    )
    if size_ms % slide_ms:
        ends = F.filter(ends, lambda end: end > ms)
    return F.when(has_windows(ms, size_ms, slide_ms), ends)


def has_windows(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Whether the ends of all sliding windows around ``ms`` fit 64 bits."""
    reachable = _MAX_LONG - size_ms - slide_ms
    return ms.between(-reachable, reachable)


def seconds_to_ms(seconds: Column) -> Column:
    """Epoch seconds as epoch milliseconds; null where those do not fit 64 bits."""
    return F.try_multiply(seconds, F.lit(1000).cast("bigint"))


def utc_date(seconds: Column) -> Column:
    """The date of epoch seconds in the session time zone; null outside the years 1 to 9999."""
    return F.when(seconds.between(*_DATE_SECONDS), F.to_date(F.timestamp_seconds(seconds)))


def format_millis(ms: Column, pattern: str) -> Column:
    """Render epoch milliseconds with a datetime pattern in the session time zone.

    Years past 9999 are written as plain digits, without the sign Spark's
    formatter puts in front of them. Times beyond the timestamp type give null.
    """
    limit = _MAX_LONG // 1000
    shown = F.when(ms.between(-limit, limit), F.timestamp_millis(ms))
    return F.regexp_replace(F.date_format(shown, pattern), r"^\+", "")
