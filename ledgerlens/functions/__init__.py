"""Column expressions shared by the operators. All are built-in Spark SQL functions (no Python UDF)."""

from ledgerlens.functions.text import (
    STRIP_PATTERN,
    is_blank,
    is_missing_id,
    is_twelve_digits,
    strip_ws,
)
from ledgerlens.functions.formatting import (
    alert_text,
    iso_text,
    parse_iso,
    txn_date,
    whole_units,
)

__all__ = [
    "STRIP_PATTERN",
    "alert_text",
    "is_blank",
    "is_missing_id",
    "is_twelve_digits",
    "iso_text",
    "parse_iso",
    "strip_ws",
    "txn_date",
    "whole_units",
]
