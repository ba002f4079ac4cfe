"""Missing-value handling, row validation and column dropping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_strings(df: DataFrame, token: str = "-", exclude: Iterable[str] = ()) -> DataFrame:
    """Null becomes ``token`` in every string column of the declared schema; numbers stay."""
    skip = set(exclude)
    cols = [c for c in _string_columns(df) if c not in skip]
    return df.na.fill(token, subset=cols) if cols else df


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty strings become null in ``cols`` (all string columns by default)."""
    targets = set(_string_columns(df) if cols is None else cols)
    return df.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def null_tokens(df: DataFrame, cols: Iterable[str], tokens: Iterable[str]) -> DataFrame:
    """Values listed in ``tokens`` (for instance 'NA' or 'null') become null in ``cols``."""
    toks = list(tokens)
    targets = set(cols)
    return df.select(
        *[F.when(~F.col(c).isin(toks), F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def split_valid(
    df: DataFrame, rules: Mapping[str, Column], reason_col: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected). ``rules`` maps a reason to a predicate that a good
    row satisfies. A rejected row carries the first reason it fails. The load goes on with
    the good rows, and the rejected ones can be reported or stored."""
    failing = [F.when(~F.coalesce(pred, F.lit(False)), F.lit(reason)) for reason, pred in rules.items()]
    tagged = df.withColumn(reason_col, F.coalesce(*failing) if failing else F.lit(None).cast("string"))
    good = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.filter(F.col(reason_col).isNotNull())
    return good, rejected


def drop_leading(df: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first ``n`` columns by position (a saved index reads back as ``_c0``)."""
    return df.drop(*df.columns[:n]) if n > 0 else df
