"""Text and key tests used by validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: every Unicode White_Space character, plus the four information
# separators U+001C..U+001F, which Python's str.strip also removes. Spark's trim only removes spaces.
STRIP_PATTERN = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"

# Exactly twelve decimal digits of any script.
TWELVE_DIGITS = r"^\p{Nd}{12}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_blank(c: str | Column) -> Column:
    """Null, or empty after stripping."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def is_missing_id(c: str | Column) -> Column:
    """An id counts as missing when it is null or 0."""
    col = _col(c)
    return col.isNull() | (col == F.lit(0))


def is_twelve_digits(c: str | Column) -> Column:
    return F.coalesce(_col(c).rlike(TWELVE_DIGITS), F.lit(False))
