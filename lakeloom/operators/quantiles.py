"""Exact median per group without holding a group's values in one task.

Pass 1 counts values per (group, coarse bucket). A window over each group's bucket counts
(bounded by the number of buckets, not rows) finds the bucket holding each middle rank
and the rank's position inside it. Pass 2 keeps only rows of those buckets, counts
distinct values there and picks the values at those positions. Both counts are
partially aggregated, so a hot group or bucket is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def exact_median(df: DataFrame, by: Sequence[str], value: str | Column, bucket_width: float = 1.0) -> DataFrame:
    """(by..., median): the middle value of each group's non-null values, or the mean of the
    two middle values for an even count. Groups without values are absent; the caller
    left-joins them back when it needs a null row."""
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))

    per_bucket = vals.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*by).orderBy("_b")
    cum = per_bucket.select(
        *by, "_b", "_c",
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*by)).alias("_n"),
    )
    # The two middle ranks (1-based); equal for an odd count.
    ranks = cum.select(
        *by, "_b", (F.col("_upto") - F.col("_c")).alias("_before"), "_upto",
        F.explode(F.array(F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2))).alias("_rank"),
    ).filter((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_upto")))
    targets = ranks.select(*by, "_b", (F.col("_rank") - F.col("_before")).alias("_pos"))

    keys = by + ["_b"]
    inside = vals.join(targets.select(*keys).distinct(), keys, "left_semi").groupBy(*keys, "_v").agg(
        F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(*keys).orderBy("_v")
    placed = inside.select(
        *keys, "_v",
        (F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_before"),
        F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
    )
    picked = placed.join(targets, keys).filter((F.col("_pos") > F.col("_before")) & (F.col("_pos") <= F.col("_upto")))
    return picked.groupBy(*by).agg(F.avg("_v").alias("median"))
