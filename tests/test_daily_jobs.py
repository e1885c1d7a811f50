"""Loads that share a table, their repeats, and what operations can ask about them, on small landing folders."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from farebox import cli
from farebox.operators.quality import filled_columns
from farebox.operators.reports import daily_trip_trend
from farebox.plans import load
from farebox.schema import EXPECTED_HEADER
from farebox.sinks import switching
from tests.test_load_jobs import BASE, _with, _write


@pytest.fixture()
def place(scratch_dir):
    """A landing folder with three good lines and a cut one, a folder for outputs, and a table name."""
    base = os.path.join(scratch_dir, f"daily-{uuid.uuid4().hex[:8]}")
    _write(base + "/in", "a.csv", [EXPECTED_HEADER, BASE, _with(11, "2"), "cut,line"])
    _write(base + "/in", "b.csv", [EXPECTED_HEADER, BASE])
    return base + "/in", base, f"shared_{uuid.uuid4().hex[:8]}"


def test_interrupted_folder_switch_is_completed(spark, place, small_dir):
    _, out, _ = place
    old, new = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    path = out + "/folder"
    switching.stage_folder(old, path)[1]()
    switching.stage_folder(new, path)
    assert [r.n for r in spark.read.parquet(path).collect()] == [1]
    # As if the job were killed after the first of three renames.
    os.rename(path, out + "/.folder-former")
    switching.finish_folder_switch(spark, path)
    assert [r.n for r in spark.read.parquet(path).collect()] == [2]


def test_columns_follow_each_files_header(spark, place):
    root, out, table = place
    order = list(range(18, -1, -1))
    turned = [",".join(line.split(",")[i] for i in order) for line in (EXPECTED_HEADER, BASE, _with(18, "77.5"))]
    _write(root, "turned.csv", [turned[0].upper().replace(",", " , "), *turned[1:]])
    _write(root, "other.csv", ["some,other,header", BASE])
    load.load_trips(spark, root, out + "/p", table, by_header=True)
    rows = [tuple(r) for r in spark.table(table).collect()]
    assert rows.count(rows[0]) and len(rows) == 6
    assert sorted(r[18] for r in rows) == [12.3] * 5 + [77.5] and {r[6] for r in rows} == {"N"}


def test_checked_load_takes_only_files_that_pass(spark, place):
    root, out, table = place
    _write(root, "wrong.csv", [EXPECTED_HEADER.lower(), BASE])
    open(root + "/empty.csv", "wb").close()
    checked = load.checked_load(spark, root, out + "/p", table, table + "_rejects")
    files = {r.file_path: (r.passed, r.loaded_rows, r.reason is None) for r in checked.files.collect()}
    assert files == {"a.csv": (True, 2, True), "b.csv": (True, 1, True), "wrong.csv": (False, 0, False), "empty.csv": (False, 0, False)}
    assert spark.table(table).count() == checked.report.good_rows == 3


def test_reconciliation_counts_both_ways(spark, place):
    root, out, table = place
    load.load_trips(spark, root, out + "/p", table)
    _write(root, "c.csv", [EXPECTED_HEADER, _with(18, "nan"), _with(18, "nan"), _with(11, "2")])
    load.load_trips(spark, root + "/b.csv", out + "/p", table)
    found = load.reconcile_table_with_files(spark, root, table)
    assert sorted((str(r.total_amount), r.payment_type, r.file_rows, r.table_rows) for r in found.collect()) == [
        ("12.3", 1, 2, 3), ("12.3", 2, 2, 1), ("nan", 1, 2, 0)
    ]


def test_daily_command(spark, place):
    root, out, table = place
    names = {r: f"{table}_{r}" for r in ("payment", "day", "hour")}
    command = ["daily", "--input", root, "--output-table", table, "--checkpoint", out + "/c",
               *[x for r, t in names.items() for x in (f"--{r}-table", t)]]
    first, again = cli.main(command, spark), cli.main(command, spark)
    assert (first["good_rows"], first["bad_rows"], again["rows_read"]) == (3, 1, 0)
    assert spark.table(names["payment"]).agg(F.sum("trips")).first()[0] == 3
