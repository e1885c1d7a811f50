"""Model-based views: held-out accuracy, forecast shape, cluster totals and anomaly scores."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.money import is_finite
from farebox.operators import models, reports
from farebox.sources.tables import trip_records


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return trip_records(spark, os.path.join(data_root, "sf0.01"))


def test_tip_model_beats_mean_baseline(trips):
    metrics = dict(models.tip_model(trips).collect())
    assert metrics["test_rows"] > 0 and metrics["train_rows"] > metrics["test_rows"]
    assert metrics["test_rmse"] < metrics["test_rmse_mean_baseline"]
    assert metrics["test_r2"] > 0.3


def test_forecast_follows_history(trips):
    rows = models.daily_forecast(trips).orderBy("forecast_date").collect()
    assert len(rows) == 14
    dates = [r.forecast_date for r in rows]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(dates, dates[1:]))
    assert all(r.weekday == r.forecast_date.isoweekday() for r in rows)
    daily = reports.daily_trip_trend(trips)
    typical = daily.select(F.percentile_approx("trips", 0.5)).collect()[0][0]
    assert all(0 <= r.trips_forecast <= 5 * typical for r in rows)
    history_end = daily.where(F.col("trips") >= typical * 0.1).select(F.max("trip_date")).collect()[0][0]
    assert dates[0] == history_end + dt.timedelta(days=1)


def test_forecast_keeps_all_days_and_ignores_stray_dates(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=d) for d in range(28)]
    times = [f"{d} 10:00:00" for d in days for _ in range(20 if d.isoweekday() < 6 else 5)] + ["2030-05-05 10:00:00", "not-a-date"]
    trips = spark.createDataFrame([(t,) for t in times], "tpep_pickup_datetime string")
    rows = models.daily_forecast(trips, horizon_days=7).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in rows] == [dt.date(2016, 1, 29) + dt.timedelta(days=d) for d in range(7)]
    for r in rows:
        assert r.trips_forecast == pytest.approx(20 if r.weekday < 6 else 5, abs=1)
    assert models.daily_forecast(trips.limit(0)).count() == 0


def test_hotspots_cover_all_located_pickups(spark, trips):
    clusters = models.pickup_hotspots(trips, k=6).collect()
    assert 1 <= len(clusters) <= 6 and all(r.converged for r in clusters)
    assert sum(r.trips for r in clusters) == models.pickup_points(trips).count()
    far = [(-73.9, 40.7)] * 5 + [(2.35, 48.85)] * 3 + [(0.0, 0.0), (float("nan"), 40.0), (None, 40.0)]
    rows = models.pickup_hotspots(spark.createDataFrame(far, "pickup_longitude double, pickup_latitude double"), k=2).collect()
    assert sorted((round(r.center_longitude, 2), r.trips) for r in rows) == [(-73.9, 5), (2.35, 3)]


def test_tip_model_scores_new_trips(trips):
    scored = models.with_expected_tip(trips.where("payment_type = 2"), models.fit_tips(trips))
    assert scored.columns == [*trips.columns, "expected_tip"]
    assert scored.where("expected_tip is not null").count() == scored.count() > 0


def test_anomaly_scores_every_trip_with_a_fare(trips):
    scored = models.fare_anomalies(trips)
    assert scored.count() == trips.count()
    assert scored.where(F.col("anomaly_score").isNull() != ~is_finite(F.col("fare_amount"))).isEmpty()
    negated = scored.where(F.col("fare_amount") < -5)
    if negated.count():
        assert negated.agg(F.min("anomaly_score")).collect()[0][0] > 3
    assert scored.select(F.percentile_approx("anomaly_score", 0.5)).collect()[0][0] < 1.5


def test_rare_rate_codes_are_measured_by_other_trips(spark):
    columns = "RatecodeID long, fare_amount double, trip_distance double, tpep_pickup_datetime string, tpep_dropoff_datetime string"
    start, end = "2016-01-01 10:00:00", "2016-01-01 10:10:00"
    common = [(1, 10.0 + k % 3, 2.0, start, end) for k in range(300)]
    odd = [(99, 500.0, 2.0, start, end), (None, 11.0, 2.0, start, end), (1, 11.0, None, start, "?"), (1, None, 2.0, start, end)]
    scored = models.fare_anomalies(spark.createDataFrame(common + odd, columns))
    assert scored.where("RatecodeID = 99").first().anomaly_score > 10
    assert scored.where("RatecodeID is null").first().anomaly_score < 1
    assert scored.where("trip_distance is null").first().anomaly_score < 1
    assert scored.where("anomaly_score is null").count() == 1
