"""Column-level building blocks: CSV fields, number casts, wall-clock times, money."""

from farebox.functions.casts import double_or_null, int_or_null, normalize_number_text
from farebox.functions.fields import field, split_csv_fields, strip_cr
from farebox.functions.money import cents, finite_or_null, is_finite, revenue
from farebox.functions.times import (
    dropoff_ts,
    iso_weekday,
    month_start,
    pickup_ts,
    wallclock_or_null,
    week_start,
)

__all__ = [
    "cents",
    "double_or_null",
    "dropoff_ts",
    "field",
    "finite_or_null",
    "int_or_null",
    "is_finite",
    "iso_weekday",
    "month_start",
    "normalize_number_text",
    "pickup_ts",
    "revenue",
    "split_csv_fields",
    "strip_cr",
    "wallclock_or_null",
    "week_start",
]
