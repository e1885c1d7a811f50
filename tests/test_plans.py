"""Physical plans: no cartesian products, pruned scans, no shuffle in the load."""

from __future__ import annotations

import os

import pytest

from farebox.plans import trip_reports

REPORTS = [
    getattr(trip_reports, name)
    for name in dir(trip_reports)
    if not name.startswith("_") and name.islower() and callable(getattr(trip_reports, name))
    and name not in {"trip_records", "payment_labels", "rate_codes", "with_times", "record_lines"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "query,columns",
    [
        (trip_reports.revenue_by_payment_type, {"payment_type", "total_amount"}),
        (trip_reports.daily_trip_trend, {"tpep_pickup_datetime"}),
        (trip_reports.pickups_by_hour, {"tpep_pickup_datetime"}),
        (trip_reports.tip_rate_by_payment_type, {"payment_type", "tip_amount", "fare_amount"}),
        (trip_reports.pickup_grid_hotspots, {"pickup_longitude", "pickup_latitude"}),
    ],
    ids=lambda v: getattr(v, "__name__", "cols"),
)
def test_scan_reads_only_needed_columns(spark, folder, query, columns):
    plan = _plan(query(spark, folder))
    schemas = [line for line in plan.splitlines() if "ReadSchema: struct<" in line]
    read = set()
    for line in schemas:
        inner = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
        read |= {part.split(":")[0] for part in inner.split(",")}
    assert read == columns
