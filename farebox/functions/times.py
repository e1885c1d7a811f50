"""Wall-clock pickup and dropoff times from the loaded time text.

Trip times are stored as the text the meter sent. Reports need them typed: a
value counts as a time only when it is exactly ``yyyy-MM-dd HH:mm:ss`` naming a
real calendar date and a time of day from 00:00:00 to 23:59:59. Everything else
(empty text, ``not-a-date``, ``2016-02-30 10:00:00``, a ``T`` separator,
fractional seconds, US-style dates) is NULL.

The result is ``timestamp_ntz``: wall-clock time with no zone, so the hour of
a trip does not depend on the session time zone, and daylight-saving gaps do
not shift anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def wallclock_or_null(text: Column) -> Column:
    """``timestamp_ntz`` of exact ``yyyy-MM-dd HH:mm:ss`` text, NULL otherwise."""
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one wall-clock time to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("bigint")


def pickup_ts(col: str = "tpep_pickup_datetime") -> Column:
    return wallclock_or_null(F.col(col)).alias("pickup_ts")


def dropoff_ts(col: str = "tpep_dropoff_datetime") -> Column:
    return wallclock_or_null(F.col(col)).alias("dropoff_ts")


def iso_weekday(ts: Column) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("bigint")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    """The first day of the month of ``day``."""
    return F.trunc(day, "month")
