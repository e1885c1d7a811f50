"""The trip record layout shared by the loader, the sinks and every report.

A raw trip line is positional: field ``i`` of a CSV line is column ``i`` below.
The same ``StructType`` drives the projection of raw lines, the Parquet sink and
the catalog table, so the three can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns in file order, with their declared types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in TRIP_FIELDS])
TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
N_TRIP_FIELDS = len(TRIP_FIELDS)

# The trip columns plus the month partition key of a month-partitioned copy.
MONTH_PARTITIONED_SCHEMA = T.StructType(
    [*TRIP_SCHEMA.fields, T.StructField("pickup_month", T.StringType(), True)]
)

# The header line a well-formed delivery starts with.
EXPECTED_HEADER = ",".join(TRIP_COLUMNS)

# The fare components that should add up to total_amount.
FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
]

# A raw delivery line: where it came from and its text.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a column type, e.g. ``bigint`` or ``timestamp_ntz``."""
    return dtype.simpleString()
