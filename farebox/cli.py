"""Command-line entry points, for schedulers that launch the jobs as programs.

    python -m farebox load --input s3a://bucket/landing --parquet-output s3a://bucket/trips \\
        --output-table taxi.trips [--rejects-table taxi.trip_rejects] [--retries 1]
    python -m farebox load-new --input ... --output-table taxi.trips --checkpoint ... [--run 2016-04-15]
    python -m farebox daily --input ... --output-table taxi.trips --checkpoint ... --payment-table ... \\
        --day-table ... --hour-table ...
    python -m farebox dashboard --trip-table taxi.trips --payment-table ... \\
        --day-table ... --hour-table ...

Each command runs one job in the current (or a new) Spark session and prints
what it did as one line of JSON.
"""

from __future__ import annotations

import argparse
import json
import sys
import uuid

from pyspark.sql import SparkSession

from farebox.plans.daily_flow import load_to_dashboard
from farebox.plans.load import load_trips, run_with_retry
from farebox.plans.outputs import refresh_dashboard
from farebox.sources.landing import DEFAULT_PATTERN
from farebox.sources.tables import trip_records
from farebox.streaming.incremental import IncrementalRun, load_new_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox", description="Load and report on delivered trip files.")
    sub = parser.add_subparsers(dest="command", required=True)

    full = sub.add_parser("load", help="full load: replace the Parquet folder, append to the table")
    full.add_argument("--input", required=True, help="landing folder, or a glob such as bucket/trips/*.csv")
    full.add_argument("--pattern", default=DEFAULT_PATTERN, help="file-name pattern of deliveries")
    full.add_argument("--parquet-output", required=True)
    full.add_argument("--output-table", required=True)
    full.add_argument("--table-path", default=None, help="location for the table when it is created")
    full.add_argument("--rejects-table", default=None)
    full.add_argument("--tap-dir", default=None, help="write the loaded records as JSON text here")
    full.add_argument("--detect-types", action="store_true", help="give a new table the column types its rows show")
    full.add_argument("--run-id", default=None, help="name of this load; repeating it replaces its rows in the table")
    full.add_argument("--retries", type=int, default=1)
    full.add_argument("--retry-delay", type=float, default=300.0, help="seconds before a retry")

    new = sub.add_parser("load-new", help="incremental load: append only files not loaded before")
    new.add_argument("--input", required=True)
    new.add_argument("--pattern", default=DEFAULT_PATTERN)
    new.add_argument("--output-table", required=True, help="table to append to, created when missing")
    new.add_argument("--table-path", default=None, help="location for the table when it is created")
    new.add_argument("--checkpoint", required=True, help="folder recording the files already loaded")
    new.add_argument("--rejects-table", default=None)
    new.add_argument("--run", default="", help="name of this run in the run history, such as its date")
    new.add_argument("--detect-types", action="store_true", help="give a new table the column types its rows show")

    daily = sub.add_parser("daily", help="incremental load, then rebuild the dashboard tables from its table")
    for flag in ("--input", "--output-table", "--checkpoint", "--payment-table", "--day-table", "--hour-table"):
        daily.add_argument(flag, required=True)
    daily.add_argument("--pattern", default=DEFAULT_PATTERN)
    daily.add_argument("--rejects-table", default=None)
    daily.add_argument("--run", default="", help="name of this run in the run history, such as its date")

    dash = sub.add_parser("dashboard", help="rebuild the dashboard tables from the trip table")
    trips = dash.add_mutually_exclusive_group(required=True)
    trips.add_argument("--trip-table", help="catalog table that the loads append to")
    trips.add_argument("--data-dir", help="folder holding trip_records.parquet")
    dash.add_argument("--payment-table", required=True)
    dash.add_argument("--day-table", required=True)
    dash.add_argument("--hour-table", required=True)
    return parser


def _counts(run: IncrementalRun) -> dict[str, int]:
    return {"batches": run.batches, "rows_read": run.rows_read, "good_rows": run.good_rows, "bad_rows": run.bad_rows}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    session = spark or SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate()
    if args.command == "load":
        run_id = args.run_id or uuid.uuid4().hex
        report = run_with_retry(
            lambda: load_trips(
                session,
                args.input,
                args.parquet_output,
                args.output_table,
                args.rejects_table,
                pattern=args.pattern,
                table_path=args.table_path,
                tap_dir=args.tap_dir,
                detect_types=args.detect_types,
                run_id=run_id,
            ),
            retries=args.retries,
            delay_seconds=args.retry_delay,
        )
        result = {"files": report.files, "good_rows": report.good_rows, "bad_rows": report.bad_rows}
    elif args.command == "load-new":
        run = load_new_files(
            session,
            args.input,
            args.output_table,
            args.checkpoint,
            table_path=args.table_path,
            rejects_table=args.rejects_table,
            run=args.run,
            pattern=args.pattern,
            detect_types=args.detect_types,
        )
        result = _counts(run)
    elif args.command == "daily":
        tables = {"payment": args.payment_table, "day": args.day_table, "hour": args.hour_table}
        run = load_to_dashboard(
            session, args.input, args.output_table, args.checkpoint, tables,
            pattern=args.pattern, rejects_table=args.rejects_table, run=args.run,
        )
        result = {**_counts(run), "tables": tables}
    else:
        tables = {"payment": args.payment_table, "day": args.day_table, "hour": args.hour_table}
        trips = session.table(args.trip_table) if args.trip_table else trip_records(session, args.data_dir)
        refresh_dashboard(trips, tables)
        result = {"tables": tables}
    print(json.dumps({"command": args.command, **result}))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
