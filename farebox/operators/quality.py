"""Data-quality checks on the loaded trip table.

The load keeps every line with enough fields and checks nothing else, so the
table carries repeated rows, unparseable times, impossible trips and totals
that do not add up. These operators measure that, each reading a column once:

* ``column_profile``: NULLs, empty text, NaN and distinct values per column;
* ``fare_reconciliation``: totals that differ from the sum of their parts;
* ``implausible_trips``: rows breaking basic plausibility rules;
* ``dedupe``: exact repeated rows collapsed with a copy count;
* ``detect_schema``: the column types a table should get from the data.

Exact repeats are found with a group-by over all 19 columns. Spark merges
copies inside each task before the shuffle, so a row repeated a million times
costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.money import is_finite
from farebox.functions.times import wallclock_or_null
from farebox.operators.trips import with_pickup
from farebox.schema import FARE_COMPONENTS, TRIP_COLUMNS, TRIP_SCHEMA, type_name

MISMATCH_TOLERANCE = 0.005
PERIOD_START = "2016-01-01"
PERIOD_END = "2016-07-01"


def _stack(pairs: list[tuple[str, Column]], key: str, value: str) -> Column:
    """An ``inline``-able array of (key, value) structs, one per pair."""
    return F.inline(
        F.array(*[F.struct(F.lit(k).alias(key), v.alias(value)) for k, v in pairs])
    )


def _profile_of(trips: DataFrame, column: T.StructField) -> DataFrame:
    """The row of ``column_profile`` for one column."""
    value = F.col("value")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    never = F.lit(False)
    values = trips.groupBy(F.col(column.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        rows(value.isNull()).alias("nulls"),
        rows(value == "" if isinstance(column.dataType, T.StringType) else never).alias("empty_texts"),
        rows(F.isnan(value) if isinstance(column.dataType, T.DoubleType) else never).alias("nans"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(column.name).alias("column_name"), "*")


def column_profile(trips: DataFrame) -> DataFrame:
    """Per column: ``nulls``, ``empty_texts``, ``nans`` and ``distinct_values``.

    Each column is read and grouped by itself, so a task holds the distinct values of one column at a
    time, in their own type: Spark's grouping treats all NaN as one value and compares text exactly.
    Repeated values are merged inside each task before the shuffle. An empty table has a row of zeros
    per column.
    """
    return reduce(DataFrame.unionAll, [_profile_of(trips, column) for column in TRIP_SCHEMA.fields])


def fare_reconciliation(trips: DataFrame, tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Per payment type: rows checked, rows whose total is off by more than ``tolerance``,
    and the summed difference of those rows."""
    amounts = [*FARE_COMPONENTS, "total_amount"]
    checked = F.lit(True)
    for a in amounts:
        checked = checked & is_finite(F.col(a))
    parts = sum((F.col(a) for a in FARE_COMPONENTS), F.lit(0.0))
    diff = F.col("total_amount") - parts
    mismatched = checked & (F.abs(diff) > tolerance)
    return trips.groupBy("payment_type").agg(
        F.count_if(checked).cast("bigint").alias("checked"),
        F.count_if(mismatched).cast("bigint").alias("mismatched"),
        F.coalesce(F.sum(F.when(mismatched, diff)), F.lit(0.0)).alias("mismatch_amount"),
    )


def implausible_trips(trips: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it; a row may break several."""
    pickup = wallclock_or_null(F.col("tpep_pickup_datetime"))
    dropoff = wallclock_or_null(F.col("tpep_dropoff_datetime"))
    start = F.lit(PERIOD_START).cast("timestamp_ntz")
    end = F.lit(PERIOD_END).cast("timestamp_ntz")
    rules = [
        ("unparseable_pickup", pickup.isNull()),
        ("pickup_outside_period", (pickup < start) | (pickup >= end)),
        ("dropoff_before_pickup", dropoff < pickup),
        ("zero_pickup_point", (F.col("pickup_longitude") == 0) & (F.col("pickup_latitude") == 0)),
        ("zero_distance", F.col("trip_distance") == 0),
        ("negative_total", F.col("total_amount") < 0),
        ("no_passengers", F.col("passenger_count") == 0),
    ]
    counts = trips.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    return counts.select(_stack([(name, F.col(name).cast("bigint")) for name, _ in rules], "rule", "rows"))


def dedupe(trips: DataFrame) -> DataFrame:
    """One row per distinct record over the 19 columns, with ``copies``."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_copies_by_day(trips: DataFrame) -> DataFrame:
    """Per pickup date: rows, distinct rows and the extra copies."""
    distinct = with_pickup(trips).groupBy("trip_date", *TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("trip_date").agg(
        F.sum("copies").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("distinct_trips"),
    ).withColumn("extra_copies", F.col("trips") - F.col("distinct_trips"))


def detect_schema(trips: DataFrame) -> DataFrame:
    """``column_name, detected_type`` for every column of ``trips``.

    Numeric columns keep their type. A text column becomes ``timestamp_ntz``
    when it has a non-empty value and every non-empty value is an exact
    wall-clock time; otherwise it stays ``string``. One aggregate pass decides
    all text columns.
    """
    text_cols = [f.name for f in trips.schema.fields if isinstance(f.dataType, T.StringType)]
    checks = []
    for name in text_cols:
        c = F.col(name)
        present = c.isNotNull() & (c != "")
        checks.append(F.count_if(present).alias(f"{name}__present"))
        checks.append(F.count_if(present & wallclock_or_null(c).isNull()).alias(f"{name}__bad"))
    decided = trips.agg(*checks) if checks else trips.sparkSession.range(1)
    pairs = []
    for f in trips.schema.fields:
        if f.name in text_cols:
            is_time = (F.col(f"{f.name}__present") > 0) & (F.col(f"{f.name}__bad") == 0)
            dtype = F.when(is_time, F.lit("timestamp_ntz")).otherwise(F.lit("string"))
        else:
            dtype = F.lit(type_name(f.dataType))
        pairs.append((f.name, dtype))
    return decided.select(_stack(pairs, "column_name", "detected_type"))


def apply_schema(trips: DataFrame, detected: dict[str, str]) -> DataFrame:
    """Cast columns to the detected types (time text through the exact parser)."""
    cols = []
    for f in trips.schema.fields:
        target = detected.get(f.name, type_name(f.dataType))
        if target == "timestamp_ntz" and isinstance(f.dataType, T.StringType):
            cols.append(wallclock_or_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(target).alias(f.name))
    return trips.select(*cols)


def filled_columns(table: DataFrame) -> DataFrame:
    """``column_name, table_type, filled_rows`` of every column; NaN and empty text count as filled."""
    counts = table.agg(*[F.count(F.col(c)).alias(c) for c in table.columns])
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("table_type"), F.col(f.name).alias("filled_rows"))
        for f in table.schema.fields
    ])
    return counts.select(F.inline(columns))
