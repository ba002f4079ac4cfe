"""Keyed tables on plain files: one row per key, whole-row replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Uses ``max(struct(order..., row))``, a partially aggregated hash aggregate, rather
    than a window. A key holding a large share of the rows is then reduced map-side
    instead of being sorted in one task. Every output column comes from a single input
    row, and exact ties resolve to the greatest whole row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*rest).alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best._row")[c].alias(c) for c in rest]
    ).select(*df.columns)


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``updates``, plus all of ``updates``.

    ``updates`` must already hold one row per key (see ``latest_per_key``). Write the
    result to a new location; never overwrite the folder ``current`` is being read from.
    """
    keys = list(keys)
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
