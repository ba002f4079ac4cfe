"""Aggregate expressions with explicit missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_of(c: str | Column) -> Column:
    """Mean that skips null and NaN (a plain avg returns NaN as soon as one NaN is present)."""
    col = _col(c)
    return F.avg(F.when(~F.isnan(col), col))


def count_where(predicate: Column) -> Column:
    """Rows for which ``predicate`` is true; false and null count in neither direction."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is 0 or null."""
    return F.when(whole > 0, part.cast("double") / whole)
