"""Amount text, alert descriptions and ISO-8601 timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_units(amount: str | Column) -> Column:
    """The amount rounded to whole units, ties to even, with comma-grouped thousands.

    format_number rounds half to even; format_string('%,.0f') would round half up.
    """
    return F.format_number(_col(amount), 0)


def alert_text(template_before: str, amount: str | Column, template_after: str) -> Column:
    return F.concat(F.lit(template_before), whole_units(amount), F.lit(template_after))


def iso_text(ts: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' only when the microseconds are not zero."""
    col = _col(ts)
    micros = F.date_format(col, "SSSSSS")
    return F.concat(
        F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
    )


def parse_iso(text: str | Column) -> Column:
    """Read ISO-8601 text without a zone back as a timestamp_ntz; unreadable text gives null."""
    return _col(text).try_cast("timestamp_ntz")


def txn_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp as written, with no zone conversion."""
    return F.to_date(_col(ts))
