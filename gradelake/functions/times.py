"""Time arithmetic on UTC instants. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND


def period_number(instant: ColumnOrName, seconds: int) -> Column:
    """Which period of ``seconds``, counted from the epoch, holds ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def ceil_epoch_minute(instant: ColumnOrName) -> Column:
    """The first whole minute that is not before ``instant``, counted from the epoch."""
    return period_number(F.timestamp_micros(F.unix_micros(instant) - 1), MINUTE) + 1


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def date_id(day: ColumnOrName) -> Column:
    """A date as the integer yyyyMMdd."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end`` minus ``start``, each first cut to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end`` minus ``start`` in seconds, with the fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_minutes(instant: ColumnOrName, minutes: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(instant) + minutes.cast("long") * MICROS_PER_MINUTE
    )
