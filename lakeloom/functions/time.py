"""Timestamp parsing and bucketing for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted timestamp text. Review times: ISO date-time with seconds, or a bare ISO date
# meaning midnight. Ride times: ISO with optional seconds, or day-first with optional
# seconds (03/04/2022 is 3 April). The shape is checked with a pattern, day-first text is
# reordered into ISO, and the ISO text is cast to timestamp_ntz. That cast rejects
# impossible dates and times (2022-02-30, 25:61) and never involves a time zone.
REVIEW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?\z"
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?\z"

_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_time(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' to timestamp_ntz; anything else is null."""
    col = _col(c)
    return F.when(col.rlike(REVIEW_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_ride_time(c: str | Column) -> Column:
    """ISO or day-first ride time text to timestamp_ntz; ISO text is never read day-first."""
    col = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(col, DAY_FIRST_PATTERN, i)

    as_iso = F.concat(part(3), F.lit("-"), F.lpad(part(2), 2, "0"), F.lit("-"), F.lpad(part(1), 2, "0"), F.lit(" "),
                      F.lpad(part(4), 2, "0"), F.lit(":"), part(5), part(6))
    return F.when(col.rlike(ISO_TIME_PATTERN), col.try_cast("timestamp_ntz")).when(
        col.rlike(DAY_FIRST_PATTERN), as_iso.try_cast("timestamp_ntz"))


def month_key(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM' text, never a timestamp."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 7)


def day_key(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_start(ts: str | Column) -> Column:
    """Midnight of the timestamp's day, as a timestamp_ntz."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds, on the clock of the values: no session zone is involved."""
    span = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    return (span.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def micros_of(ts: str | Column) -> Column:
    """Microseconds since 1970 on the clock of the value."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours as a fraction."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_HOUR))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) / 1 hour) as bigint; negative spans floor downward (-0.5 h is -1)."""
    micros = micros_between(start, end)
    # Exact integer floor division: (a - pmod(a, b)) / b.
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("bigint")
