"""Event-time window counts over epoch-millisecond columns.

Sliding windows are computed in two steps: first one row per key and slide-sized
slot, so raw rows are touched once rather than once per window. The slots of a
key are then put in order, which tells where the content of its windows changes,
and each stretch without a change is worked out once for all its windows. What is
sorted are slots, never the many more windows, and a hot key has no more rows
there than the log has slots. Tasks count about ``COUNTED_ROWS`` rows and take
about ``SLOT_ROWS`` slots each, so more rows mean more tasks, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.times import duration_ms, floor_to, has_windows, sliding_ends, tumbling_end
from tidemark.session import materialize

#: Rows that one task counts by key and slot, about.
COUNTED_ROWS = 1_000_000
#: Rows of keys and slots that one task spreads over windows, about.
SLOT_ROWS = 250_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str | Column,
    size: int | str,
    count_col: str = "count",
    end_col: str = "window_end",
) -> DataFrame:
    """Rows per key and epoch-aligned tumbling window; one row per non-empty group; rows without a window count nowhere."""
    size_ms = duration_ms(size)
    return (
        df.select(*keys, tumbling_end(_col(time_ms), size_ms).alias(end_col))
        .where(F.col(end_col).isNotNull())
        .groupBy(*keys, end_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str | Column,
    size: int | str,
    slide: int | str,
    count_col: str = "count",
    end_col: str = "window_end",
    leaders: int | None = None,
    sure: Column | None = None,
    closed_ms: str | Column | None = None,
) -> DataFrame:
    """Rows per key and sliding window (epoch-aligned, half-open); windows without rows give none.

    With ``leaders``, counts that are certainly not among that many largest of their window
    are left out, so that few are left to rank. If the caller will take rows off the counts
    before it ranks them, ``sure`` tells the rows that stay in all their windows.

    A late row misses the windows that end at its ``closed_ms`` or before; null closes none.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms == slide_ms:
        return tumbling_counts(df, keys, time_ms, size_ms, count_col, end_col)
    step = math.gcd(size_ms, slide_ms)
    slot = floor_to(_col(time_ms), step).alias("_slot")
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // COUNTED_ROWS))
    late = F.lit(None).cast("bigint") if closed_ms is None else _late_entry(_col(time_ms), _col(closed_ms), step)
    stays = (F.lit(True) if sure is None else sure) & late.isNull()
    dealt = df.select(*keys, slot, late.alias("_late"), stays.alias("_stays")).repartition(tasks, *keys, "_slot")
    slots = dealt.groupBy(*keys, "_slot", "_late").agg(F.count(F.lit(1)).alias("_held"), F.count_if("_stays").alias("_sure"))
    slots = slot_table(slots, size_ms, slide_ms).where(F.col("_late").isNull() | (F.col("_late") <= F.col("_slot") + size_ms))
    enters = F.coalesce(F.col("_late"), F.col("_slot") + step)

    def held(order: WindowSpec) -> Column:
        # What has entered less what has left, which is one sum for all windows of a key.
        return F.nullif(F.sum("_held").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))

    counts = over_windows(slots, keys, held, -F.col("_held"), size_ms, slide_ms, count_col, end_col, enters)
    if leaders is None:
        return counts
    least = materialize(least_leading(slots, leaders, size_ms, slide_ms, end_col), "least_leading")
    return counts.join(least, end_col, "left").where(F.col("_least").isNull() | (F.col(count_col) >= F.col("_least"))).drop("_least")


def _late_entry(time_ms: Column, closed_ms: Column, step: int) -> Column:
    """The first end after ``closed_ms`` that a window can have, if windows of ``time_ms`` had ended by then; else null."""
    after = F.coalesce(F.try_add(floor_to(closed_ms, step), F.lit(step)), F.lit(2**63 - 1))
    return F.when(closed_ms >= F.try_add(floor_to(time_ms, step), F.lit(step)), after)


def slot_table(slots: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """The slots that have windows, computed once."""
    return materialize(slots.where(has_windows(F.col("_slot"), size_ms, slide_ms)), "slots")


def least_leading(slots: DataFrame, leaders: int, size_ms: int, slide_ms: int, end_col: str) -> DataFrame:
    """For each window, a count in ``_least`` that at least ``leaders`` keys reach in it.

    That many keys reach it in a single slot of the window already. Slots with fewer keys tell nothing.
    """
    sizes = slots.groupBy("_slot", "_sure").agg(F.count(F.lit(1)).alias("_keys"))
    largest_first = Window.partitionBy("_slot").orderBy(F.desc("_sure")).rowsBetween(Window.unboundedPreceding, 0)
    reached = sizes.withColumn("_keys", F.sum("_keys").over(largest_first)).where(F.col("_keys") >= leaders)
    reached = reached.groupBy("_slot").agg(F.max("_sure").alias("_least"))
    ends = F.explode(sliding_ends(F.col("_slot"), size_ms, slide_ms)).alias(end_col)
    return reached.select("_least", ends).groupBy(end_col).agg(F.max("_least").alias("_least"))


def over_windows(
    slots: DataFrame,
    keys: Sequence[str],
    merge: Callable[[WindowSpec], Column],
    leaving: Column,
    size_ms: int,
    slide_ms: int,
    out: str,
    end_col: str,
    enters_at: Column | None = None,
) -> DataFrame:
    """``merge`` of the slots that each key has in every sliding window; windows without any give no row.

    ``slots`` is a :func:`slot_table` with one row per key and ``_slot``, the start of a stretch as long as
    the greatest common divisor of size and slide, with its content in ``_held``.
    A key's slots come in the order of the ends from which windows hold them, and once more, with ``leaving``
    for ``_held``, at the first end that is past them. ``merge`` takes that order and returns what the
    windows hold from each such row on, or null for nothing. Slots that come late into their windows tell
    in ``enters_at`` the first end that counts.
    """
    step = math.gcd(size_ms, slide_ms)
    tasks = max(slots.sparkSession.sparkContext.defaultParallelism, -(-slots.count() // SLOT_ROWS))
    dealt = slots.repartition(tasks, *keys) if keys else slots
    # A slot comes into the windows that end after it, and leaves those that end a window's length later.
    enters_at = F.col("_slot") + step if enters_at is None else enters_at
    enters = F.struct(enters_at.alias("at"), F.col("_held").alias("held"))
    leaves = F.struct((F.col("_slot") + size_ms + step).alias("at"), leaving.alias("held"))
    changes = dealt.select(*keys, F.inline(F.array(enters, leaves)).alias("_at", "_held"))
    order = Window.partitionBy(*keys).orderBy("_at")
    stretches = changes.select(*keys, "_at", merge(order).alias(out), F.lead("_at").over(order).alias("_next"))
    first = F.col("_at") + F.pmod(F.lit(size_ms) - F.col("_at"), F.lit(slide_ms))
    stretches = stretches.withColumn("_first", first).where(F.col(out).isNotNull() & (F.col("_first") < F.col("_next")))
    ends = F.sequence("_first", F.col("_next") - step, F.lit(slide_ms).cast("bigint"))
    return stretches.select(*keys, F.explode(ends).alias(end_col), out)


def sliding_partials(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str | Column,
    size: int | str,
    slide: int | str,
    count_col: str = "count",
    end_col: str = "window_end",
) -> DataFrame:
    """Partial counts per key and sliding window: summed per (key, window) they give :func:`sliding_counts`.

    Each row is one slot's count spread to one window containing the slot, so
    a caller can union other partial counts (say, state carried from earlier
    data) and sum everything in a single aggregation.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    slot = "_slot_start"
    # Window bounds are multiples of gcd(size, slide), so all times in one such
    # slot belong to the same windows (the slide itself when it divides the size).
    slot_ms = math.gcd(size_ms, slide_ms)
    per_slot = (
        df.select(*keys, floor_to(_col(time_ms), slot_ms).alias(slot))
        .groupBy(*keys, slot)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_slot.select(
        *keys, F.col("_n").alias(count_col), F.explode(sliding_ends(F.col(slot), size_ms, slide_ms)).alias(end_col)
    )


def explode_sliding(
    df: DataFrame, time_ms: str | Column, size: int | str, slide: int | str, end_col: str = "window_end"
) -> DataFrame:
    """One row per input row and sliding window containing it, with the window's end."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    return df.withColumn(end_col, F.explode(sliding_ends(_col(time_ms), size_ms, slide_ms)))


def sliding_uniques(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str | Column,
    member: str,
    size: int | str,
    slide: int | str,
    count_col: str = "members",
    end_col: str = "window_end",
    log_registers: int = 14,
) -> DataFrame:
    """About how many different ``member`` values each key has per sliding window.

    Members are counted by HyperLogLog sketches, one per key and slot, which are
    merged for each window; so a member counts once in a window, and a group
    takes at most ``2 ** log_registers`` bytes however many it has. The standard
    error is about ``1.04 / sqrt(2 ** log_registers)``, 0.8 % by default; small
    groups are told almost exactly. Null members count nowhere.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    slot = floor_to(_col(time_ms), math.gcd(size_ms, slide_ms)).alias("_slot")
    counted = df.where(F.col(member).isNotNull()).select(*keys, slot, F.col(member).alias("_member"))
    slots = counted.groupBy(*keys, "_slot").agg(F.hll_sketch_agg("_member", log_registers).alias("_held"))

    def members(order: WindowSpec) -> Column:
        frame = order.rangeBetween(math.gcd(size_ms, slide_ms) - size_ms, 0)
        # Without any sketch the union is an empty one, which counts no member.
        return F.nullif(F.hll_sketch_estimate(F.hll_union_agg("_held").over(frame)), F.lit(0))

    slots = slot_table(slots, size_ms, slide_ms)
    return over_windows(slots, keys, members, F.lit(None), size_ms, slide_ms, count_col, end_col)
