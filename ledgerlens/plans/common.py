"""Shared pieces of the job plans."""

from __future__ import annotations

import datetime as dt

# Audit clock used when a caller passes none, so that a rerun over the same input gives the same
# alerts; the daily job passes its own run time.
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 0, 0, 0)
