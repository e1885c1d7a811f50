"""Demand reports against SQL over the same tables, and their corner cases on hand-made trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from farebox.operators import demand
from farebox.plans import demand_reports
from farebox.schema import TRIP_SCHEMA
from tests.oracle import assert_same, duck

NAMES = ["peak_trips_in_progress", "taxi_supply_balance", "unusual_demand_days", "origin_destination_flows"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_equals_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same(getattr(demand_reports, name)(spark, path), duck(path), getattr(demand_reports, f"{name.upper()}_SQL"))


def test_trips_over_midnight_and_empty_days(spark):
    # Made-up trips: one over two midnights, one that ends as another begins, one without length.
    times = [
        ("2016-03-01 23:00:00", "2016-03-03 01:00:00"),
        ("2016-03-01 23:00:00", "2016-03-01 23:30:00"),
        ("2016-03-01 23:30:00", "2016-03-01 23:40:00"),
        ("2016-03-03 02:00:00", "2016-03-03 02:00:01"),
        ("2016-03-04 02:00:00", "2016-03-04 02:00:00"),
        ("2016-03-05 02:00:00", "not-a-date"),
    ]
    rows = [tuple({"tpep_pickup_datetime": p, "tpep_dropoff_datetime": d}.get(f.name) for f in TRIP_SCHEMA) for p, d in times]
    found = demand.peak_trips_in_progress(spark.createDataFrame(rows, TRIP_SCHEMA)).orderBy("trip_date").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2016, 3, 1), 2, dt.datetime(2016, 3, 1, 23)),
        (dt.date(2016, 3, 3), 1, dt.datetime(2016, 3, 3)),
    ]


def test_no_task_sweeps_all_events(spark, small_dir):
    plan = demand_reports.peak_trips_in_progress(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(whole) <= 1
