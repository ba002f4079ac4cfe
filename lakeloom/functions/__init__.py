"""Column expressions. Every function returns a native Spark ``Column``; none is a Python UDF."""

from lakeloom.functions.text import full_name, keep_text, strip_spaces, clean_text, utf16_length, is_blank
from lakeloom.functions.time import (
    parse_review_time, parse_ride_time, month_key, day_key, day_start, whole_hours, hours_between, micros_between, micros_of,
)
from lakeloom.functions.keys import to_decimal18, zero_if_missing, ride_key, path_month, month_paths
from lakeloom.functions.documents import row_document, object_keys, fixed2

__all__ = [
    "full_name", "keep_text", "strip_spaces", "clean_text", "utf16_length", "is_blank",
    "parse_review_time", "parse_ride_time", "month_key", "day_key", "day_start", "whole_hours",
    "hours_between", "micros_between", "micros_of", "to_decimal18", "zero_if_missing", "ride_key", "path_month", "month_paths",
    "row_document", "object_keys", "fixed2",
]
