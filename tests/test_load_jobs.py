"""The load jobs on small landing folders built here, odd lines included."""

from __future__ import annotations

import gzip
import itertools
import math
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from farebox import cli
from farebox.functions import double_or_null, int_or_null
from farebox.operators.reports import daily_trip_trend
from farebox.plans import load
from farebox.schema import EXPECTED_HEADER, TRIP_COLUMNS
from farebox.sources import landing, manifest
from tests import brute

# A made-up trip line in the delivered layout.
BASE = "1,2016-03-01 18:05:00,2016-03-01 18:20:00,2,2.5,1,N,-73.97,40.76,-73.99,40.74,1,9.0,0.5,0.5,2.0,0.0,0.3,12.3"


def _with(pos: int, value: str) -> str:
    f = BASE.split(",")
    f[pos] = value
    return ",".join(f)


ODD_LINES = [
    BASE,
    ",".join(BASE.split(",")[:18]),
    BASE + ",x,y",
    _with(18, ""),
    _with(3, "1.0"),
    _with(6, '"N,x"'),
    _with(6, ""),
    _with(1, "not-a-date"),
    _with(18, "-12.3"),
    "",
    "   ",
    "," * 18,
    EXPECTED_HEADER,
    _with(6, '"N'),
    BASE,
    _with(18, "nan"),
    _with(3, "٣"),
    _with(12, "1_000"),
]


def _write(root: str, rel: str, lines: list[str], crlf: bool = False) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\r\n" if crlf else "\n").join(lines).encode("utf-8")
    if rel.endswith(".gz"):
        data = gzip.compress(data)
    with open(path, "wb") as out:
        out.write(data)


def _expected(files: dict[str, list[str]]):
    good, bad = [], []
    for rel, lines in files.items():
        for line in lines[1:]:
            fields = brute.split(line)
            (good if len(fields) >= 19 else bad).append((rel, line, len(fields)))
    return good, bad


@pytest.fixture()
def folder(scratch_dir):
    root = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex[:8]}")
    files = {
        "landing/a.csv": [EXPECTED_HEADER, *ODD_LINES],
        "landing/b.csv": [EXPECTED_HEADER, BASE, _with(11, "2")],
        "landing/c.csv": [EXPECTED_HEADER],
        "landing/sub/d.csv.gz": [EXPECTED_HEADER, "", _with(11, "3")],
        "landing/e.csv": ["VendorID,other", BASE, BASE],
    }
    for rel, lines in files.items():
        _write(root, rel, lines, crlf=rel == "landing/b.csv")
    open(os.path.join(root, "landing", "f_empty.csv"), "wb").close()
    _write(root, "landing/_hidden.csv", [EXPECTED_HEADER, BASE])
    return root, files


def test_counts_and_rejects(spark, folder):
    root, files = folder
    good, bad = _expected(files)
    counts = load.row_counts(spark, root).collect()[0]
    assert (counts.good_rows, counts.bad_rows) == (len(good), len(bad))
    rejects = sorted((r.file_path, r.line, r.n_fields) for r in load.quarantine_rejects(spark, root).collect())
    assert rejects == sorted(bad)
    summary = {r.file_path: (r.good_rows, r.bad_rows) for r in load.file_load_summary(spark, root).collect()}
    assert summary["landing/c.csv"] == (0, 0)
    assert sum(g for g, _ in summary.values()) == len(good)
    mismatched = {r.file_path: r.header for r in load.header_mismatch_files(spark, root).collect()}
    assert mismatched == {"landing/e.csv": "VendorID,other"}


def test_header_dropped_per_split(spark, folder):
    root, files = folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = sorted((r.file_path, r.line) for r in landing.skip_header(spark, root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = sorted((rel, l) for rel, ls in files.items() for l in ls[1:])
    assert lines == want


def test_load_trips_twice(spark, folder, scratch_dir):
    root, files = folder
    good, bad = _expected(files)
    out = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex[:8]}")
    table = f"trips_{uuid.uuid4().hex[:8]}"
    rejects = f"rejects_{uuid.uuid4().hex[:8]}"
    for run in (1, 2):
        report = load.load_trips(
            spark, root, out + "/parquet", table, rejects,
            table_path=out + "/table", rejects_path=out + "/rejects",
        )
        assert (report.good_rows, report.bad_rows) == (len(good), len(bad))
        assert spark.read.parquet(out + "/parquet").count() == len(good)
        assert spark.table(table).count() == run * len(good)
    parquet = spark.read.parquet(out + "/parquet")
    assert parquet.columns == TRIP_COLUMNS
    assert spark.table(rejects).count() == len(bad)
    rows = parquet.collect()
    want = sorted((brute.typed(brute.split(line)) for _, line, _ in good), key=repr)
    got = sorted([list(r) for r in rows], key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)) or a == b


def test_manifest_lists_zero_byte_files(spark, folder):
    root, files = folder
    listed = {r.file_path: r.size_bytes for r in manifest.input_manifest(spark, root).collect()}
    assert listed["landing/f_empty.csv"] == 0
    assert "landing/_hidden.csv" not in listed
    assert listed["landing/a.csv"] == len("\n".join(files["landing/a.csv"]).encode("utf-8"))
    assert set(listed) == set(files) | {"landing/f_empty.csv"}


def test_plan_of_load_has_no_shuffle(spark, folder):
    root, _ = folder
    split = load.split_data_lines(load.landing_lines(spark, root))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_scheduled_runs_append_everything(spark, folder, scratch_dir):
    root, files = folder
    good, _ = _expected(files)
    out = os.path.join(scratch_dir, f"sched-{uuid.uuid4().hex[:8]}")
    table = f"sched_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        load.scheduled_daily_load(spark, root, out + "/parquet", table, table_path=out + "/table")
    _write(root, "landing/late.csv", [EXPECTED_HEADER, BASE])
    load.scheduled_daily_load(spark, root, out + "/parquet", table, table_path=out + "/table")
    assert spark.table(table).count() == 3 * len(good) + 1
    assert spark.read.parquet(out + "/parquet").count() == len(good) + 1


def test_retry_reruns_once_after_failure():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("first attempt fails")
        return load.LoadReport(1, 2, 3)

    assert load.run_with_retry(flaky, retries=1, delay_seconds=0) == load.LoadReport(1, 2, 3)
    assert len(calls) == 2
    with pytest.raises(RuntimeError):
        load.run_with_retry(lambda: (_ for _ in ()).throw(RuntimeError("always")), retries=1, delay_seconds=0)


def test_detected_schema_applies(spark):
    from farebox.operators.quality import apply_schema, detect_schema

    # Made-up rows: one time column that always parses, one that does not.
    df = spark.createDataFrame(
        [("2016-01-01 10:00:00", "x", 1), ("", "2016-01-01 10:00:00", 2), (None, "y", 3)],
        "a string, b string, n bigint",
    )
    detected = dict(detect_schema(df).collect())
    assert detected == {"a": "timestamp_ntz", "b": "string", "n": "bigint"}
    typed = apply_schema(df, detected)
    assert dict(typed.dtypes) == {"a": "timestamp_ntz", "b": "string", "n": "bigint"}


def test_retry_after_failed_append_leaves_one_run(spark, folder, scratch_dir, monkeypatch):
    root, files = folder
    good, _ = _expected(files)
    out = os.path.join(scratch_dir, f"retry-{uuid.uuid4().hex[:8]}")
    table = f"retry_{uuid.uuid4().hex[:8]}"
    real_folder = load.stage_folder
    attempts = []

    def folder_switch_failing_once(*args, **kwargs):
        rows, switch = real_folder(*args, **kwargs)

        def failing() -> None:
            raise RuntimeError("storage unavailable after the table has the new rows")

        attempts.append(1)
        return rows, failing if len(attempts) == 1 else switch

    monkeypatch.setattr(load, "stage_folder", folder_switch_failing_once)
    load.scheduled_daily_load(
        spark, root, out + "/parquet", table, table_path=out + "/table", retry_delay_seconds=0
    )
    assert len(attempts) == 2
    assert spark.table(table).count() == len(good)
    assert spark.read.parquet(out + "/parquet").count() == len(good)


def test_line_stream_restart_adds_no_duplicates(spark, scratch_dir):
    from farebox.schema import LINE_SCHEMA
    from farebox.streaming import streams

    base = os.path.join(scratch_dir, f"lines-{uuid.uuid4().hex[:8]}")
    # Made-up delivered lines, written as two parts of a line table.
    part1 = [("a.csv", 1, EXPECTED_HEADER), ("a.csv", 2, BASE), ("a.csv", 3, "short,line")]
    part2 = [("b.csv", 1, EXPECTED_HEADER), ("b.csv", 2, _with(11, "2") + "\r")]
    spark.createDataFrame(part1, LINE_SCHEMA).write.parquet(base + "/lines/p1")
    source = base + "/lines/*"

    def run():
        lines = spark.readStream.schema(LINE_SCHEMA).parquet(source)
        streams.lines_to_table_query(lines, base + "/table", base + "/ckpt")

    run()
    run()
    spark.createDataFrame(part2, LINE_SCHEMA).write.parquet(base + "/lines/p2")
    run()
    table = spark.read.parquet(base + "/table")
    assert sorted((r.file_path, r.line_no, r.payment_type) for r in table.collect()) == [
        ("a.csv", 2, 1),
        ("b.csv", 2, 2),
    ]


def test_record_tap_side_output(spark, folder, scratch_dir):
    root, files = folder
    good, _ = _expected(files)
    out = os.path.join(scratch_dir, f"tap-{uuid.uuid4().hex[:8]}")
    load.load_trips(spark, root, out + "/parquet", f"tap_{uuid.uuid4().hex[:8]}", table_path=out + "/table",
                    tap_dir=out + "/tap")
    lines = [r.value for r in spark.read.text(out + "/tap").collect()]
    assert len(lines) == len(good)
    assert all(line.startswith('{"VendorID":') for line in lines)


def test_command_line_load(spark, folder, scratch_dir):
    from farebox.cli import main

    root, files = folder
    good, bad = _expected(files)
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    table = f"cli_{uuid.uuid4().hex[:8]}"
    result = main(
        ["load", "--input", root, "--parquet-output", out + "/parquet", "--output-table", table,
         "--table-path", out + "/table", "--retry-delay", "0"],
        spark=spark,
    )
    assert (result["good_rows"], result["bad_rows"]) == (len(good), len(bad))
    assert spark.table(table).count() == len(good)
    new = main(["load-new", "--input", root, "--output-table", table, "--checkpoint", out + "/ckpt"], spark=spark)
    assert (new["good_rows"], new["bad_rows"]) == (len(good), len(bad))
    assert spark.table(table).count() == 2 * len(good)


def test_load_of_folder_without_lines(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"empty-{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(root, "landing"))
    open(os.path.join(root, "landing", "nothing_empty.csv"), "wb").close()
    out = os.path.join(scratch_dir, f"empty-out-{uuid.uuid4().hex[:8]}")
    table = f"empty_{uuid.uuid4().hex[:8]}"
    report = load.load_trips(spark, root, out + "/parquet", table, table_path=out + "/table")
    assert (report.good_rows, report.bad_rows) == (0, 0)
    assert spark.table(table).count() == 0
    assert spark.table(table).columns == TRIP_COLUMNS
    assert load.row_counts(spark, root).collect()[0].asDict() == {"good_rows": 0, "bad_rows": 0}


def test_command_line_dashboard(spark, data_root):
    from farebox.cli import main

    folder = os.path.join(data_root, "sf0.001")
    names = {k: f"dash_{k}_{uuid.uuid4().hex[:8]}" for k in ("payment", "day", "hour")}
    main(
        ["dashboard", "--data-dir", folder, "--payment-table", names["payment"], "--day-table", names["day"],
         "--hour-table", names["hour"]],
        spark=spark,
    )
    trips = spark.read.parquet(os.path.join(folder, "trip_records.parquet")).count()
    assert spark.table(names["payment"]).agg({"trips": "sum"}).collect()[0][0] == trips
    assert spark.table(names["hour"]).count() <= 24
    assert spark.table(names["day"]).columns == ["report", "key", "trips", "revenue"]


def test_clean_load_skips_the_rejects_pass(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"clean-{uuid.uuid4().hex[:8]}")
    _write(root, "landing/a.csv", [EXPECTED_HEADER, BASE, _with(11, "2")])
    out = os.path.join(scratch_dir, f"clean-out-{uuid.uuid4().hex[:8]}")
    rejects = f"clean_rejects_{uuid.uuid4().hex[:8]}"
    report = load.load_trips(
        spark, root, out + "/parquet", f"clean_{uuid.uuid4().hex[:8]}", rejects,
        table_path=out + "/table", rejects_path=out + "/rejects",
    )
    assert (report.good_rows, report.bad_rows) == (2, 0)
    table = spark.table(rejects)
    assert table.count() == 0
    assert table.columns == ["file_path", "line", "n_fields", "reason"]


def test_generated_code_of_a_load_is_small_enough_to_be_compiled(spark, folder, capsys):
    root, _ = folder
    split = load.split_data_lines(load.landing_lines(spark, root))
    load.project_trips(split.where(load.is_kept())).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_numbers_of_plain_lines_follow_the_rules_for_single_numbers(spark):
    texts = ["".join(chars) for n in range(4) for chars in itertools.product("07.: ,YN+-", repeat=n)]
    # Made-up lines that hold the same text in every field.
    lines = spark.createDataFrame([([text] * 19,) for text in texts], "fields array<string>")
    trips = load.project_trips(lines).select("store_and_fwd_flag", "VendorID", "total_amount")
    text = F.col("store_and_fwd_flag")
    wrong = ~F.col("VendorID").eqNullSafe(int_or_null(text)) | ~F.col("total_amount").eqNullSafe(double_or_null(text))
    assert trips.count() == len(texts)
    assert trips.where(wrong).isEmpty()


def test_load_from_an_input_glob(spark, folder, scratch_dir):
    root, files = folder
    good, _ = _expected({k: v for k, v in files.items() if k.startswith("landing/") and k.count("/") == 1
                         and k.endswith(".csv")})
    out = os.path.join(scratch_dir, f"glob-{uuid.uuid4().hex[:8]}")
    report = load.load_trips(spark, os.path.join(root, "landing", "*.csv"), out + "/parquet",
                             f"glob_{uuid.uuid4().hex[:8]}", table_path=out + "/table")
    assert report.good_rows == len(good)
    paths = {r.file_path for r in load.file_load_summary(spark, os.path.join(root, "landing", "*.csv")).collect()}
    assert paths == {"a.csv", "b.csv", "c.csv", "e.csv"}


def test_manifest_of_an_input_glob(spark, folder):
    root, _ = folder
    listed = {r.file_path for r in manifest.input_manifest(spark, os.path.join(root, "landing", "*.csv")).collect()}
    assert listed == {"a.csv", "b.csv", "c.csv", "e.csv", "f_empty.csv"}


def test_load_accepts_any_file_name(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"names-{uuid.uuid4().hex[:8]}")
    names = ["a b/my file.csv", "a b/1+1=2 50%.csv", "\u00e9t\u00e9.csv"]
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("header\n" + "1\u0085," * 18 + "9\ncut,line\n")
    out = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex[:8]}")
    rejects = f"rejects_{uuid.uuid4().hex[:8]}"
    report = load.load_trips(spark, root, out, f"trips_{uuid.uuid4().hex[:8]}", rejects)
    assert (report.files, report.good_rows, report.bad_rows) == (3, 3, 3)
    assert sorted(r.file_path for r in spark.table(rejects).collect()) == sorted(names)


def test_dashboard_over_loaded_tables(spark, folder, scratch_dir):
    root, files = folder
    good, _ = _expected(files)
    out = os.path.join(scratch_dir, f"named-{uuid.uuid4().hex[:8]}")
    full, new = f"full_{uuid.uuid4().hex[:8]}", f"new_{uuid.uuid4().hex[:8]}"
    cli.main(["load", "--input", root, "--parquet-output", out + "/p", "--output-table", full, "--table-path", out + "/t", "--detect-types"], spark)
    cli.main(["load-new", "--input", root, "--checkpoint", out + "/c", "--output-table", new], spark)
    cli.main(["load-new", "--input", root, "--checkpoint", out + "/c", "--output-table", new], spark)
    for table in (full, new):
        reports = {r: f"{table}_{r}" for r in ("payment", "day", "hour")}
        cli.main(["dashboard", "--trip-table", table, *[x for r, t in reports.items() for x in (f"--{r}-table", t)]], spark)
        assert spark.table(reports["payment"]).agg(F.sum("trips")).first()[0] == len(good)
    assert spark.table(f"{full}_hour").exceptAll(spark.table(f"{new}_hour")).isEmpty()
