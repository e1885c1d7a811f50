"""Approximate reports over the trip table of a data folder (see ``farebox.operators.estimates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import estimates
from farebox.sources.tables import trip_records


def approx_distinct_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_points_estimate``: about how many distinct pickup points the table holds."""
    return estimates.approx_distinct_points(trip_records(spark, data_dir))


def approx_fare_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_hour, fare_p50, fare_p90``: approximate fare median and 90th percentile."""
    return estimates.approx_fare_quantiles(trip_records(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, revenue_estimate`` from a random tenth of the trips."""
    return estimates.sampled_revenue(trip_records(spark, data_dir), fraction=0.1)


def heavy_hitter_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cell_x, cell_y, trips_estimate`` of cells with more than 1% of located pickups."""
    return estimates.heavy_hitter_cells(trip_records(spark, data_dir), share=0.01)


# The cells holding more than 1% of located pickups, with their exact counts.
HEAVY_HITTER_PICKUP_CELLS_SQL = """
WITH cells AS (
  SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x,
         CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y, count(*) AS trips
  FROM trip_records
  WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
    AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
  GROUP BY 1, 2)
SELECT cell_x, cell_y, CAST(trips AS DOUBLE) AS trips_estimate
FROM cells WHERE trips > 0.01 * (SELECT sum(trips) FROM cells)"""
