"""Exam business rules that must be consistent across batch reports and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions.columns import ColumnOrName, as_column
from gradelake.functions.times import add_minutes

# The application's default session TTL.
DEFAULT_SESSION_MINUTES = 30

# The application's failure statuses: two exact names, plus keywords matched as substrings.
STORE_CALL_FAILED = "store_call_failed"
EXPIRED = "Expired"
FAILURE_KEYWORDS = ("fail", "error")


def session_expiry(start: ColumnOrName, ttl_minutes: ColumnOrName) -> Column:
    """Return the session's start time plus its TTL. Student activity does not extend the TTL."""
    return add_minutes(start, F.coalesce(ttl_minutes, F.lit(DEFAULT_SESSION_MINUTES)))


def is_failure(status_name: ColumnOrName) -> Column:
    """Return whether a status indicates a failed submission. The match is case-sensitive."""
    status_col = as_column(status_name)
    return status_col.rlike("|".join(FAILURE_KEYWORDS)) | (status_col == EXPIRED)
