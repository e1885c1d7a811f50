"""Properties that must hold whatever the data: totals agree, shares sum to one,
and results do not depend on the session time zone or the shuffle partition count."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators import reports
from farebox.operators.trips import with_pickup
from farebox.sources.tables import trip_records
from tests.oracle import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trips(request, spark, data_root):
    return trip_records(spark, os.path.join(data_root, request.param))


def _total(df, col="trips"):
    return df.agg(F.sum(col)).collect()[0][0]


def test_time_grains_agree(trips):
    timed = with_pickup(trips).count()
    assert _total(reports.daily_trip_trend(trips)) == timed
    assert _total(reports.pickups_by_hour(trips)) == timed
    assert _total(reports.weekly_trip_trend(trips)) == timed
    assert _total(reports.monthly_trip_trend(trips)) == timed
    assert _total(reports.weekday_hour_heatmap(trips)) == timed
    assert _total(reports.trips_by_weekday(trips)) == timed


def test_rollup_levels_add_up(trips):
    rolled = reports.revenue_rollup_vendor_payment(trips).collect()
    by_level = {lvl: [r for r in rolled if r.grouping_level == lvl] for lvl in (0, 1, 2)}
    assert len(by_level[2]) == 1 and by_level[2][0].trips == trips.count()
    for vendor_row in by_level[1]:
        pairs = [r.trips for r in by_level[0] if r.VendorID == vendor_row.VendorID]
        assert sum(pairs) == vendor_row.trips


def test_shares_sum_to_one(trips):
    shares = [r.revenue_share for r in reports.payment_revenue_share(trips).collect() if r.revenue_share is not None]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    assert math.isclose(_total(reports.passenger_count_distribution(trips), "trip_share"), 1.0, rel_tol=1e-9)
    daily = reports.payment_mix_daily_share(trips).groupBy("trip_date").agg(F.sum("trip_share").alias("s"))
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in daily.collect())


def test_independent_of_time_zone_and_partitions(spark, trips):
    def snapshot():
        return [
            sorted(rows_of(reports.pickups_by_hour(trips)), key=repr),
            sorted(rows_of(reports.daily_revenue_by_payment_type(trips)), key=repr),
            sorted(rows_of(reports.trip_duration_by_hour(trips)), key=repr),
        ]

    before = snapshot()
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert before == after


def test_revenue_segments_with_labels(spark, trips, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "payment_labels.parquet"))
    segmented = reports.revenue_by_payment_type(trips, by=["RatecodeID"], labels=labels)
    assert segmented.columns == ["RatecodeID", "payment_type", "payment_label", "trips", "revenue"]
    assert _total(segmented) == trips.count()
    by_code = {r.payment_type: r.payment_label for r in labels.collect()}
    for r in segmented.collect():
        assert r.payment_label == by_code.get(r.payment_type)
