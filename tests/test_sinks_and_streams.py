"""Sinks, streams and estimates against exact results over the same tables."""

from __future__ import annotations

import json
import math
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from farebox.operators import estimates, reports
from farebox.operators.quality import column_profile
from farebox.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.tables import table_path, trip_records
from farebox.streaming import streams
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_stream_reports_equal_batch(spark, folder):
    from farebox.plans import trip_reports as tr

    con = duck(folder)
    assert_same(streams.stream_revenue_by_payment_type(spark, folder), con, tr.REVENUE_BY_PAYMENT_TYPE_SQL)
    assert_same(streams.stream_daily_trip_counts(spark, folder), con, tr.DAILY_TRIP_TREND_SQL)


def test_stream_restart_adds_nothing(spark, folder, scratch_dir):
    base = os.path.join(scratch_dir, f"restart-{uuid.uuid4().hex[:8]}")
    src = os.path.join(base, "src")
    rows = trip_records(spark, folder)
    rows.where(F.col("payment_type") == 1).write.parquet(os.path.join(src, "part1"))
    source = os.path.join(src, "*")
    stream = spark.readStream.schema(TRIP_SCHEMA).parquet(source)
    report = streams.running_revenue_by_payment_type(stream)
    streams.run_upsert(report, base + "/out", "payment_type", base + "/ckpt")
    streams.run_upsert(
        streams.running_revenue_by_payment_type(spark.readStream.schema(TRIP_SCHEMA).parquet(source)),
        base + "/out", "payment_type", base + "/ckpt",
    )
    rows.where(F.col("payment_type") != 1).write.parquet(os.path.join(src, "part2"))
    streams.run_upsert(
        streams.running_revenue_by_payment_type(spark.readStream.schema(TRIP_SCHEMA).parquet(source)),
        base + "/out", "payment_type", base + "/ckpt",
    )
    got = spark.read.schema("trips bigint, revenue double, payment_type bigint").parquet(base + "/out")
    want = reports.revenue_by_payment_type(rows.where(F.col("payment_type").isNotNull()))
    g = {r.payment_type: (r.trips, r.revenue) for r in got.collect()}
    w = {r.payment_type: (r.trips, r.revenue) for r in want.collect()}
    assert g == w


def test_hourly_windows_count_timed_trips(spark, folder):
    windows = streams.stream_hourly_pickups_windowed(spark, folder)
    assert windows.columns == ["window_start", "window_end", "trips"]
    assert windows.where(F.col("window_end") <= F.col("window_start")).count() == 0
    assert windows.agg(F.sum("trips")).collect()[0][0] <= reports.pickups_by_hour(trip_records(spark, folder)).agg(
        F.sum("trips")
    ).collect()[0][0]


def test_estimates_within_bounds(spark, folder):
    trips = trip_records(spark, folder)
    con = duck(folder)
    exact = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT pickup_longitude, pickup_latitude FROM trip_records "
        "WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL)"
    ).fetchall()[0][0]
    est = estimates.approx_distinct_points(trips).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact
    cells = {(r.cell_x, r.cell_y): r.trips for r in reports.pickup_cells(trips).collect()}
    n = sum(cells.values())
    hitters = {(r.cell_x, r.cell_y): r.trips_estimate for r in estimates.heavy_hitter_cells(trips).collect()}
    assert {c for c, t in cells.items() if t > 0.01 * n} <= set(hitters)
    assert all(cells[c] >= 0.009 * n and abs(cells[c] - t) <= 0.001 * n for c, t in hitters.items())
    fares = con.execute(
        "SELECT pickup_hour, list(fare_amount ORDER BY fare_amount) FROM (SELECT hour(try_strptime(tpep_pickup_datetime, "
        "'%Y-%m-%d %H:%M:%S')) AS pickup_hour, fare_amount FROM trip_records WHERE regexp_full_match(tpep_pickup_datetime, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND isfinite(fare_amount)) WHERE pickup_hour IS NOT NULL "
        "GROUP BY 1"
    ).fetchall()
    by_hour = dict(fares)
    for r in estimates.approx_fare_quantiles(trips).collect():
        values = by_hour[r.pickup_hour]
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_watermark_drops_late_rows(spark, scratch_dir):
    base = os.path.join(scratch_dir, f"late-{uuid.uuid4().hex[:8]}")
    names = TRIP_COLUMNS

    def rows(times):
        # Made-up trips that differ only in pickup time.
        out = []
        for t in times:
            values = {n: None for n in names}
            values["tpep_pickup_datetime"] = t
            values["tpep_dropoff_datetime"] = t
            values["store_and_fwd_flag"] = "N"
            out.append(tuple(values[n] for n in names))
        return spark.createDataFrame(out, TRIP_SCHEMA)

    rows(["2016-03-01 08:10:00", "2016-03-01 08:20:00", "2016-03-01 10:30:00", "2030-01-01 00:00:00"]).write.parquet(base + "/src/p1")
    source = base + "/src/*"

    def run():
        windows = streams.hourly_pickups_windowed(spark.readStream.schema(TRIP_SCHEMA).parquet(source), "2016-07-01 00:00:00")
        streams.run_append(windows, base + "/out", base + "/ckpt")

    run()
    # 07:xx is older than the watermark (10:30 minus two hours); 13:00 moves it on.
    rows(["2016-03-01 07:15:00", "2016-03-01 10:40:00", "2016-03-01 13:00:00"]).write.parquet(base + "/src/p2")
    run()
    out = {str(r.window_start): r.trips for r in spark.read.parquet(base + "/out").collect()}
    assert out.get("2016-03-01 08:00:00") == 2
    assert "2016-03-01 07:00:00" not in out
    # The pickup in 2030 moves no watermark: later rows on time still count.
    assert out.get("2016-03-01 10:00:00") == 2


def test_profile_of_an_empty_table(spark):
    rows = column_profile(spark.createDataFrame([], TRIP_SCHEMA)).collect()
    assert sorted(r.column_name for r in rows) == sorted(TRIP_COLUMNS)
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_sampled_revenue_close_for_large_groups(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    trips = trip_records(spark, folder)
    exact = {r.payment_type: (r.trips, r.revenue) for r in reports.revenue_by_payment_type(trips).collect()}
    whole = sum(v for _, v in exact.values() if v is not None)
    estimate = {r.payment_type: r.revenue_estimate for r in estimates.sampled_revenue(trips, 0.1).collect()}
    checked = 0
    for code, (n, revenue) in exact.items():
        if n >= 20_000 and revenue is not None and revenue >= 0.01 * whole:
            assert abs(estimate[code] - revenue) <= 0.05 * abs(revenue), code
            checked += 1
    assert checked >= 1


def test_line_streams_match_sql(spark, folder):
    con = duck(folder)
    assert_same(streams.stream_trip_lines_to_table(spark, folder), con, streams.STREAM_TRIP_LINES_TO_TABLE_SQL)
    assert_same(streams.stream_late_trip_quarantine(spark, folder), con, streams.STREAM_LATE_TRIP_QUARANTINE_SQL)
    assert_same(streams.stream_dedupe_lines(spark, folder), con, streams.STREAM_DEDUPE_LINES_SQL)


def test_heavy_hitters_match_sql(spark, folder):
    from farebox.plans import estimates as plans_estimates

    assert_same(
        plans_estimates.heavy_hitter_pickup_cells(spark, folder), duck(folder),
        plans_estimates.HEAVY_HITTER_PICKUP_CELLS_SQL,
    )


def test_column_profile_groups_one_column_at_a_time(spark, tmp_path):
    nan = float("nan")
    texts = {"tpep_pickup_datetime": "", "store_and_fwd_flag": "N"}
    row = [texts.get(f.name, "x") if f.dataType.typeName() == "string" else nan if f.dataType.typeName() == "double" else 1 for f in TRIP_SCHEMA]
    spark.createDataFrame([row, row, [None] * len(row)], TRIP_SCHEMA).write.parquet(str(tmp_path / "trips"))
    profile = column_profile(spark.read.schema(TRIP_SCHEMA).parquet(str(tmp_path / "trips")))
    scans = [line for line in profile._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in line]
    assert len(scans) == len(row) and not any("," in scan.split("ReadSchema:")[1] for scan in scans)
    found = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert found["VendorID"] == (1, 0, 0, 1) and found["fare_amount"] == (1, 0, 2, 1)
    assert found["tpep_pickup_datetime"] == (1, 2, 0, 1) and found["store_and_fwd_flag"] == (1, 0, 0, 1)
