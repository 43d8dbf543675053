"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters per group (for instance per window) while
it streams through its rows in Arrow batches; summaries of all tasks are then
merged by summing counters and subtracting the (k+1)-th largest sum, which keeps
the classic guarantee: every estimate is at most the true count and at least
the true count minus ``N / (k + 1)``, where ``N`` is the group's row count.
With ``k = ceil(1 / eps)`` the error is below ``eps * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.session import materialize


#: Buckets in which a group's counters are ranked before they are ranked together.
BUCKETS = 16


def counters_for(eps: float) -> int:
    """Counters per summary for an error below ``eps`` times the group's rows."""
    return int(math.ceil(1.0 / eps))


def _prune(state: pd.DataFrame, groups: list[str], k: int) -> pd.DataFrame:
    """Keep each group's summary within ``k`` counters: subtract the (k+1)-th largest count."""
    state = state.sort_values([*groups, "count"], ascending=[True] * len(groups) + [False], kind="stable")
    order = state.groupby(groups, sort=False, dropna=False).cumcount()
    cut = state["count"].where(order == k).fillna(0)
    cut = cut.groupby([state[g] for g in groups], dropna=False).transform("max")
    state = state.assign(count=state["count"] - cut)
    return state[state["count"] > 0]


def _merge(parts: list[pd.DataFrame], keys: list[str], value: str) -> pd.DataFrame:
    both = pd.concat(parts, ignore_index=True)
    return both.groupby(keys, dropna=False, sort=False, as_index=False)[value].sum()


def _task_summaries(groups: list[str], item: str, k: int, floor_rows: int = 200_000):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Batch counts wait in ``pending`` until they outgrow the merged summary
        # (or ``floor_rows``), so a merge re-reads no more rows than were added
        # since the last one: linear work, and memory within a constant factor
        # of k counters per group.
        state: pd.DataFrame | None = None
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        sizes: list[pd.DataFrame] = []

        def fold() -> pd.DataFrame:
            merged = _merge(([state] if state is not None else []) + pending, [*groups, item], "count")
            if merged.groupby(groups, dropna=False, sort=False).size().max() > k:
                merged = _prune(merged, groups, k)
            return merged

        for batch in batches:
            counted = batch.groupby([*groups, item], dropna=False, sort=False).size().rename("count").reset_index()
            sizes.append(batch.groupby(groups, dropna=False, sort=False).size().rename("rows").reset_index())
            pending.append(counted)
            pending_rows += len(counted)
            if pending_rows > max(floor_rows, 0 if state is None else len(state)):
                state, pending, pending_rows = fold(), [], 0
        if state is None and not pending:
            return
        if pending:
            state = fold()
        totals = _merge(sizes, groups, "rows")
        yield state.assign(rows=0)[[*groups, item, "count", "rows"]].astype({"count": "int64", "rows": "int64"})
        # One marker row per group carries its row count N, with no item.
        yield totals.assign(**{item: None, "count": 0})[[*groups, item, "count", "rows"]].astype({"rows": "int64"})

    return summarise


def frequent_items(df: DataFrame, group_cols: Sequence[str], item_col: str, eps: float) -> DataFrame:
    """Per group: ``item_col``, ``est_count`` (Misra-Gries estimate) and ``group_rows`` (N).

    Only items with a positive estimate appear; at most ``k = ceil(1/eps)`` per
    group. Memory per task is ``k`` counters per group it sees. Without group
    columns the whole input is one group.
    """
    groups = list(group_cols) or ["_whole"]
    staged = df if group_cols else df.withColumn("_whole", F.lit(0))
    k = counters_for(eps)
    in_schema = staged.select(*groups, item_col).schema
    out_schema = StructType([*in_schema.fields, StructField("count", LongType()), StructField("rows", LongType())])
    summaries = staged.select(*groups, item_col).mapInPandas(_task_summaries(groups, item_col, k), out_schema)
    # Three branches read the summaries (group sizes, the cut, the estimates).
    # They are small - at most k counters per group and task - so they are
    # written once below the checkpoint root rather than recomputed, Python
    # step included, for each branch.
    summaries = materialize(summaries, "frequent_items")
    # One aggregation merges the counters and the group sizes (the size markers
    # have a null item).
    merged = summaries.groupBy(*groups, item_col).agg(
        F.sum("count").alias("_sum"), F.sum("rows").alias("_rows")
    )
    rows = merged.where(F.col(item_col).isNull()).select(*groups, F.col("_rows").alias("group_rows"))
    counts = merged.where(F.col("_sum") > 0).select(*groups, item_col, "_sum")
    # The (k+1)-th largest sum of a group is among the k+1 largest of each of its
    # buckets, so no task ranks all the counters that many tasks have summarised.
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(F.desc("_sum"))
    by_sum = Window.partitionBy(*groups).orderBy(F.desc("_sum"))
    cut = (
        counts.withColumn("_bucket", F.pmod(F.xxhash64(item_col), F.lit(BUCKETS)))
        .withColumn("_pos", F.row_number().over(in_bucket))
        .where(F.col("_pos") <= k + 1)
        .withColumn("_pos", F.row_number().over(by_sum))
        .where(F.col("_pos") == k + 1)
        .select(*groups, F.col("_sum").alias("_cut"))
    )
    est = (
        counts.join(cut, groups, "left")
        .withColumn("est_count", (F.col("_sum") - F.coalesce(F.col("_cut"), F.lit(0))).cast("bigint"))
        .where("est_count > 0")
        .select(*groups, item_col, "est_count")
        .join(rows, groups, "inner")
    )
    return est if group_cols else est.drop("_whole")
