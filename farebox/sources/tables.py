"""Reading the loaded tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Reads go through ``spark.read.parquet``, so filters and column selections
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import TRIP_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded trip table, its 19 columns in declared order."""
    return read_table(spark, data_dir, "trip_records").select(*TRIP_COLUMNS)


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_lines")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_labels")


def rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_codes")
