"""Number conversion and key expressions for the keyed ride tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DECIMAL18 = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal18(c: str | Column) -> Column:
    """A double as decimal(38,18): its shortest decimal text, rounded half up to 18 places.

    Null stays null; NaN and values too large for the type become null as well.
    """
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col).try_cast(DECIMAL18)


def zero_if_missing(c: str | Column) -> Column:
    """``to_decimal18`` with null and NaN turned into 0."""
    return F.coalesce(to_decimal18(c), F.lit(0).cast(DECIMAL18))


def decimal_text(c: str | Column) -> Column:
    """A decimal(38,18) in plain notation with all its decimals.

    A cast to string writes small values as 0E-18 when ANSI mode is off, but never one from 1 up.
    """
    col = _col(c)
    below_one = F.concat(F.when(col < 0, "-").otherwise(""), F.lit("0"), F.substring((F.abs(col).try_cast("decimal(19,18)") + 1).cast("string"), 2, 19))
    return F.when(F.abs(col) >= 1, col.cast("string")).otherwise(below_one)


def ride_key(speed: str | Column, return_id: str | Column, departure: str | Column) -> Column:
    """Composite ride key: speed as plain 18-decimal text, return station id ('' if null) and
    departure as 'yyyy-MM-dd HH:mm:ss', joined by '_'."""
    return F.concat_ws(
        "_",
        decimal_text(zero_if_missing(speed)),
        F.coalesce(_col(return_id), F.lit("")),
        F.substring(_col(departure).cast("timestamp_ntz").cast("string"), 1, 19),
    )


def path_month(path: str | Column) -> Column:
    """Month of a monthly file: its base name up to the first '_' ('2021-04_date.csv' -> '2021-04')."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), "_", 1)


# Object keys of the raw monthly file and of the processed route-count file of one month.
RAW_KEY_FORMAT = "by_months/%s_date.csv"
PROCESSED_KEY_FORMAT = "processed_by_spark/%s_modified.csv"


def month_paths(month: str | Column) -> tuple[Column, Column]:
    """(raw key, processed key) of a month."""
    m = _col(month)
    return F.format_string(RAW_KEY_FORMAT, m), F.format_string(PROCESSED_KEY_FORMAT, m)
