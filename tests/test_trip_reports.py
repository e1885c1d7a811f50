"""Every trip-table report against its SQL statement, on two data folders."""

from __future__ import annotations

import os

import pytest

from farebox.plans import trip_reports as tr
from tests.oracle import assert_same, duck

CASES = [
    (tr.revenue_by_payment_type, tr.REVENUE_BY_PAYMENT_TYPE_SQL),
    (tr.revenue_by_payment_label, tr.REVENUE_BY_PAYMENT_LABEL_SQL),
    (tr.revenue_by_payment_and_ratecode, tr.REVENUE_BY_PAYMENT_AND_RATECODE_SQL),
    (tr.revenue_by_payment_month, tr.REVENUE_BY_PAYMENT_MONTH_SQL),
    (tr.daily_revenue_by_payment_type, tr.DAILY_REVENUE_BY_PAYMENT_TYPE_SQL),
    (tr.vendor_daily_volume, tr.VENDOR_DAILY_VOLUME_SQL),
    (tr.weekday_hour_heatmap, tr.WEEKDAY_HOUR_HEATMAP_SQL),
    (tr.revenue_share, tr.REVENUE_SHARE_SQL),
    (tr.revenue_rollup_vendor_payment, tr.REVENUE_ROLLUP_VENDOR_PAYMENT_SQL),
    (tr.tip_rate_by_payment_type, tr.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (tr.unlabeled_payment_codes, tr.UNLABELED_PAYMENT_CODES_SQL),
    (tr.daily_trip_trend, tr.DAILY_TRIP_TREND_SQL),
    (tr.weekly_trip_trend, tr.WEEKLY_TRIP_TREND_SQL),
    (tr.monthly_trip_trend, tr.MONTHLY_TRIP_TREND_SQL),
    (tr.pickups_by_hour, tr.PICKUPS_BY_HOUR_SQL),
    (tr.peak_pickup_hours, tr.PEAK_PICKUP_HOURS_SQL),
    (tr.weekday_weekend_trips, tr.WEEKDAY_WEEKEND_TRIPS_SQL),
    (tr.trips_by_weekday, tr.TRIPS_BY_WEEKDAY_SQL),
    (tr.peak_hours_by_month, tr.PEAK_HOURS_BY_MONTH_SQL),
    (tr.top_hours_per_weekday, tr.TOP_HOURS_PER_WEEKDAY_SQL),
    (tr.payment_mix_daily_share, tr.PAYMENT_MIX_DAILY_SHARE_SQL),
    (tr.daily_trips_moving_average, tr.DAILY_TRIPS_MOVING_AVERAGE_SQL),
    (tr.daily_trip_change, tr.DAILY_TRIP_CHANGE_SQL),
    (tr.cumulative_daily_revenue, tr.CUMULATIVE_DAILY_REVENUE_SQL),
    (tr.top_revenue_days, tr.TOP_REVENUE_DAYS_SQL),
    (tr.monthly_kpi_summary, tr.MONTHLY_KPI_SUMMARY_SQL),
    (tr.trip_duration_by_hour, tr.TRIP_DURATION_BY_HOUR_SQL),
    (tr.pickup_grid_hotspots, tr.PICKUP_GRID_HOTSPOTS_SQL),
    (tr.passenger_count_distribution, tr.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (tr.dedupe_trip_records, tr.DEDUPE_TRIP_RECORDS_SQL),
    (tr.duplicate_copies_by_day, tr.DUPLICATE_COPIES_BY_DAY_SQL),
    (tr.fare_reconciliation, tr.FARE_RECONCILIATION_SQL),
    (tr.implausible_trip_audit, tr.IMPLAUSIBLE_TRIP_AUDIT_SQL),
    (tr.column_quality_profile, tr.COLUMN_QUALITY_PROFILE_SQL),
    (tr.parse_timestamps, tr.PARSE_TIMESTAMPS_SQL),
    (tr.detect_schema, tr.DETECT_SCHEMA_SQL),
    (tr.fare_per_mile_by_hour, tr.FARE_PER_MILE_BY_HOUR_SQL),
    (tr.revenue_by_vendor_and_ratecode, tr.REVENUE_BY_VENDOR_AND_RATECODE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, folder, con, query, sql):
    assert_same(query(spark, folder), con, sql)
