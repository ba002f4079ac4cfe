"""Tie-aware ranking without sorting whole groups in one task.

``rank() OVER (PARTITION BY g ORDER BY m DESC)`` sorts every row of a group in a single task,
which breaks down when a group holds a large share of the rows. The rank of a value only
depends on how many rows carry a larger value, so we rank the *histogram* of
(group, value) instead. It has one row per distinct value and is built with a partially
aggregated ``groupBy``. The ranks are then joined back. The window runs over the histogram,
whose size is bounded by the number of distinct metric values, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    metric: str,
    rank_col: str = "rank",
    max_rank: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same ``by`` group with a strictly larger
    ``metric``. Ties share a rank and leave gaps, and null metrics rank after all values.
    With ``max_rank``, only rows ranked at most that are kept, so a group may keep more
    than ``max_rank`` rows when there are ties.

    Without ``by`` the rank is global. A global window has a single partition: with
    ``max_rank`` it sees at most that many rows; without it, it sees one row per distinct
    value, so use that only on small results.
    """
    by = list(by)
    hist = df.groupBy(*by, metric).agg(F.count(F.lit(1)).alias("_n"))
    if not by and max_rank is not None:
        # A value ranked at most k is among the k largest distinct values, so the single
        # window partition of a global ranking only ever sees k rows (distributed top-k).
        hist = hist.orderBy(F.col(metric).desc_nulls_last()).limit(max_rank)
    above = Window.partitionBy(*by).orderBy(F.col(metric).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = hist.select(
        *[F.col(c).alias("_r_" + c) for c in by + [metric]],
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    if max_rank is not None:
        ranked = ranked.filter(F.col(rank_col) <= max_rank)
    cond = [df[c].eqNullSafe(ranked["_r_" + c]) for c in by + [metric]]
    return df.join(ranked, cond, "inner").drop(*["_r_" + c for c in by + [metric]])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Plans as a distributed top-k (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def keep_max(df: DataFrame, by: Sequence[str], metric: str) -> DataFrame:
    """Rows whose non-null ``metric`` equals the maximum of their ``by`` group (all ties kept)."""
    present = df.filter(F.col(metric).isNotNull())
    return rank_within(present, by, metric, "_rank", max_rank=1).drop("_rank")
