"""Turning raw delivery lines into typed trip records.

A data line is kept when it splits into at least 19 fields; that is the only
check the load makes. Fields 0-18 are named by position: three stay text as
they are (the two time texts and the store-and-forward flag), four become
``bigint`` and twelve ``double``, NULL where the text is not a number. Extra
fields are ignored. Everything here is a column expression over a DataFrame
with a ``line`` column, so the same code serves batch reads of the landing
folder, the ``trip_lines`` table and streams.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import CASTS_PLAINLY, double_text, int_text
from farebox.functions.fields import field, split_csv_fields, strip_cr
from farebox.schema import N_TRIP_FIELDS, TRIP_COLUMNS, TRIP_FIELDS
from farebox.session import broadcast_if_small

REJECT_REASON = f"too few fields: fewer than {N_TRIP_FIELDS}"

# Zero-based positions of the integer and the decimal trip fields.
INT_POSITIONS = [i for i, (_, t) in enumerate(TRIP_FIELDS) if isinstance(t, T.LongType)]
DOUBLE_POSITIONS = [i for i, (_, t) in enumerate(TRIP_FIELDS) if isinstance(t, T.DoubleType)]


def _castable(text: Column, pos: Column) -> Column:
    """The text of field ``pos`` in a form that a plain cast to its type reads by the rules of ``casts``."""
    return (
        F.when(pos.isin(INT_POSITIONS), int_text(text)).when(pos.isin(DOUBLE_POSITIONS), double_text(text)).otherwise(text)
    )


@lru_cache(maxsize=1)
def _columns_of_fields(_context: SparkContext) -> tuple[Column, list[Column]]:
    """The column ``fields`` made castable, and the 19 named, typed trip columns of that.

    Nearly all lines hold only characters that need no look at each number. Keeping the rules for the others out
    of the trip columns also keeps the code that Spark generates for them small enough to be compiled.
    They are put together once per application instead of once per load.
    """
    fields = F.col("fields")
    castable = F.when(F.concat_ws(",", fields).rlike(CASTS_PLAINLY), fields).otherwise(F.transform(fields, _castable))
    typed = [
        (field(fields, i) if isinstance(dtype, T.StringType) else field(fields, i).try_cast(dtype)).alias(name)
        for i, (name, dtype) in enumerate(TRIP_FIELDS)
    ]
    return castable.alias("fields"), typed


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields`` to a frame of lines."""
    fields = split_csv_fields(F.col(line))
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields").cast("bigint"))


def is_kept(n_fields: Column | str = "n_fields") -> Column:
    c = F.col(n_fields) if isinstance(n_fields, str) else n_fields
    return c >= N_TRIP_FIELDS


def drop_short_rows(split_lines: DataFrame) -> DataFrame:
    """Keep lines with at least 19 fields, the loader's only filter."""
    return split_lines.where(is_kept())


def project_trips(split_lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Name and type the first 19 fields; ``keep`` names columns carried in front."""
    castable, typed = _columns_of_fields(split_lines.sparkSession.sparkContext)
    return split_lines.select(*keep, castable).select(*keep, *typed)


def quarantine(split_lines: DataFrame) -> DataFrame:
    """Rejected lines with their file, field count and the reason."""
    return split_lines.where(~is_kept()).select(
        "file_path", "line", "n_fields", F.lit(REJECT_REASON).alias("reason")
    )


def line_counts(split_lines: DataFrame) -> DataFrame:
    """One row: ``good_rows`` kept and ``bad_rows`` rejected lines."""
    kept = is_kept()
    return split_lines.agg(
        F.count_if(kept).cast("bigint").alias("good_rows"),
        F.count_if(~kept).cast("bigint").alias("bad_rows"),
    )


def table_lines(trip_lines: DataFrame, data_only: bool = True) -> DataFrame:
    """Lines of the ``trip_lines`` table without their ``\\r``; data lines only by default."""
    df = trip_lines.select("file_path", "line_no", strip_cr(F.col("line")).alias("line"))
    return df.where(F.col("line_no") > 1) if data_only else df


def column_order(header_fields: Column) -> Column:
    """Where each trip column stands (from 1) in a header that names all 19 in another order; else NULL.

    Letter case and spaces around names do not matter. NULL means that fields are in trip order.
    """
    names = F.transform(header_fields, lambda name: F.lower(F.trim(name)))
    places = F.transform(F.array(*[F.lit(c.lower()) for c in TRIP_COLUMNS]), lambda c: F.array_position(names, c).cast("int"))
    in_order = places == F.sequence(F.lit(1), F.lit(N_TRIP_FIELDS))
    return F.when((F.size(header_fields) == N_TRIP_FIELDS) & ~F.array_contains(places, 0) & ~in_order, places)


def fields_by_header(split_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Put the fields of each line into trip order, as its file's header names them.

    ``headers`` holds the split first line of each file (file_path, fields). Only files with
    another order than the trip columns' are joined, so lines stay where they were read as long as the
    list of those files is small.
    """
    # Grouping keeps the filter on the order above the choice of headers; below it, every data line would be compared.
    by_file = headers.groupBy("file_path").agg(F.first("fields").alias("fields"))
    orders = by_file.select("file_path", column_order(F.col("fields")).alias("order_")).where("order_ IS NOT NULL")
    path_bytes = 500
    ordered = split_lines.join(broadcast_if_small(orders, orders.count(), path_bytes), "file_path", "left")
    sorted_fields = F.transform("order_", lambda place: F.get("fields", place - 1))
    return ordered.withColumn(
        "fields", F.when(F.col("order_").isNull() | ~is_kept(), F.col("fields")).otherwise(sorted_fields)
    ).select(*split_lines.columns)
