"""Derived trip columns shared by the reports.

Reports read the loaded table, where times are text. ``with_pickup`` adds the
parsed pickup time and the calendar keys the reports group on. Every derived
column is a plain expression, so Catalyst keeps only the ones a report uses
and the Parquet scan reads only the columns behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import iso_weekday, month_start, wallclock_or_null, week_start


def with_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` (``timestamp_ntz``, NULL when the text is not a time)."""
    return trips.withColumns(
        {
            "pickup_ts": wallclock_or_null(F.col("tpep_pickup_datetime")),
            "dropoff_ts": wallclock_or_null(F.col("tpep_dropoff_datetime")),
        }
    )


def with_pickup(trips: DataFrame) -> DataFrame:
    """Rows with a valid pickup time, plus its date, hour, weekday, week and month."""
    ts = wallclock_or_null(F.col("tpep_pickup_datetime"))
    timed = trips.withColumn("pickup_ts", ts).where(F.col("pickup_ts").isNotNull())
    day = F.col("pickup_ts").cast("date")
    return timed.withColumns(
        {
            "trip_date": day,
            "pickup_hour": F.hour("pickup_ts").cast("bigint"),
            "weekday": iso_weekday(F.col("pickup_ts")),
            "week_start": week_start(day),
            "month_start": month_start(day),
        }
    )
