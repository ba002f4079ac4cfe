"""Text expressions for names and review comments."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters treated as whitespace, as Python's str.isspace() defines it:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F, U+3000. Spark's \s and trim() cover fewer, so the class is spelled out.
WHITESPACE = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)
# Punctuation kept in cleaned comments, besides ASCII letters and whitespace.
KEPT_PUNCTUATION = ".,!?'"

_NOT_KEPT = "[^A-Za-z" + WHITESPACE + r"\.,!\?']"
_EDGE_SPACE = "^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+$"
_ONLY_SPACE = "^[" + WHITESPACE + "]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a missing part is left out with its space."""
    return F.concat_ws(" ", _col(first), _col(last))


def keep_text(c: str | Column) -> Column:
    """Delete everything but ASCII letters, whitespace and . , ! ? ' (digits, accents, emoji go)."""
    return F.regexp_replace(_col(c), _NOT_KEPT, "")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind; inner runs stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: str | Column) -> Column:
    """``keep_text`` then ``strip_spaces``: the review comment cleaner."""
    return strip_spaces(keep_text(c))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text."""
    col = _col(c)
    return col.isNull() | col.rlike(_ONLY_SPACE)


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, as JavaScript counts it (emoji count twice)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")
