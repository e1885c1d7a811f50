"""Listing the landing folder before a load.

One row per delivered file with its stored size and modification time,
zero-byte deliveries included. Spark's file scans skip zero-byte files (they
have no data to split), so the list comes from the record of a stream over the folder, which
has them, and the sizes from a scan that reads no contents. Names starting with ``_`` or
``.`` are hidden, as for Spark's readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.file_record import present_files
from farebox.sources.landing import DEFAULT_PATTERN, relative_path, root_path


def utc_time(milliseconds: Column) -> Column:
    """The UTC wall-clock time of a number of milliseconds since 1970."""
    seconds = (milliseconds / 1000).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def with_sizes(spark: SparkSession, files: DataFrame, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Add size_bytes to rows with a file_path below ``root``."""
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select(relative_path(F.col("_metadata.file_path"), root_path(spark, root)).alias("file_path"), "length")
    )
    return files.join(scan, "file_path", "left").withColumn("size_bytes", F.coalesce("length", F.lit(0))).drop("length")


def input_manifest(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``file_path, size_bytes, modified_at`` (UTC wall-clock) of the files a load of ``root`` would see.

    ``root`` is a folder or a glob, as for the load.
    """
    listed = with_sizes(spark, present_files(spark, root, pattern), root, pattern)
    return listed.select("file_path", "size_bytes", utc_time(F.col("modified_ms")).alias("modified_at"))
