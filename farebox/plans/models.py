"""Model-based views of the trip table of a data folder (see ``farebox.operators.models``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import models
from farebox.sources.tables import trip_records


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cluster_id, center_longitude, center_latitude, trips``: k-means pickup hotspots."""
    return models.pickup_hotspots(trip_records(spark, data_dir))


def daily_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """``forecast_date, weekday, trips_forecast`` for the two weeks after the daily history."""
    return models.daily_forecast(trip_records(spark, data_dir))


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``metric, value``: held-out quality of the card-tip model against a mean baseline."""
    return models.tip_model(trip_records(spark, data_dir))


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its peer-median fare and robust anomaly score."""
    return models.fare_anomalies(trip_records(spark, data_dir))
