"""Running totals over long timelines without sorting a whole timeline in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_totals(events: DataFrame, by: Sequence[str], part: Column, at: str = "at", change: str = "change") -> DataFrame:
    """(by..., part, at, change, total): the sum of ``change`` up to and including each moment of a ``by`` group.

    Changes at the same moment become one row. ``part`` cuts the timeline, for instance into days;
    it must never fall while ``at`` rises. Each part is summed on its own and starts from the total
    of the parts before it, so a task sorts the distinct moments of one part, and one row per part.
    Null keys form a group of their own.
    """
    by = list(by)
    moments = events.groupBy(*by, part.alias("part"), at).agg(F.sum(change).alias(change))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*by, "part").agg(F.sum(change).alias("_sum")).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("part").alias("_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = [moments[c].eqNullSafe(carried[f"_{c}"]) for c in [*by, "part"]]
    upto = Window.partitionBy(*by, "part").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    inside = moments.join(carried, same).withColumn("total", F.col("_before") + F.sum(change).over(upto))
    return inside.select(*by, "part", at, change, "total")


def held_spans(totals: DataFrame, holds: Column, held_before: Column) -> DataFrame:
    """Rows of ``running_totals`` at which a condition begins (``step`` 1) or ends (-1) to hold.

    ``holds`` tells it for the moment, ``held_before`` for the time just before. As spans that touch
    share a moment, the condition goes on there and no row is made.
    """
    step = holds.cast("int") - held_before.cast("int")
    return totals.withColumn("step", step).where("step != 0")
