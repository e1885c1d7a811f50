"""The batch load of a landing folder, and the reports that look at raw files.

``load_trips`` is the daily job: read every delivered file, drop each file's
header, split and type the lines, then write

1. the Parquet folder with the kept rows (Snappy, declared schema), replacing the last one,
2. the rejects table with the lines that had too few fields, replacing the last one,
3. the same kept rows as one load of the catalog table, beside the rows of earlier loads.

All three are written first and switched in at the end, so a run that fails on the way changes
nothing. A run repeated under its ``run_id`` replaces its own rows in the table.

The counts of kept and rejected lines are gathered by an ``Observation`` on the
first write, so they cost no extra pass; the rejects are read in a second,
split-only pass, which is skipped when the first pass rejected nothing. The file list is pinned once, so all
outputs describe the same files even while new deliveries land.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import revenue
from farebox.operators.loading import (
    fields_by_header,
    is_kept,
    line_counts,
    project_trips,
    quarantine,
)
from farebox.schema import EXPECTED_HEADER
from farebox.session import broadcast_if_small, work_dir
from farebox.sinks.load_tables import cast_to, stage_load
from farebox.sinks.switching import stage_folder, stage_table
from farebox.sinks.writers import conform, record_tap, write_table
from farebox.sources.file_record import present_files
from farebox.sources.landing import DEFAULT_PATTERN, scan_lines_flagged


@dataclass(frozen=True)
class LoadReport:
    """What one load run did."""

    files: int
    good_rows: int
    bad_rows: int


def landing_lines(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``file_path, line, is_first, fields, n_fields`` for every line of the landing folder.

    The files are listed once, here: every pass over the result reads the same set, whatever lands later.
    """
    return scan_lines_flagged(spark, root, pattern, with_fields=True)


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (each file's first line dropped) with ``fields`` and ``n_fields``."""
    return lines.where(~F.col("is_first")).select("file_path", "line", "fields", "n_fields")


def observed(split: DataFrame) -> tuple[DataFrame, Observation]:
    """``split`` with an observation of its ``good_rows`` and ``bad_rows``, ready after the first pass over it."""
    counts = Observation(f"line_counts_{uuid.uuid4().hex}")
    kept = is_kept()
    return split.observe(counts, F.count_if(kept).alias("good_rows"), F.count_if(~kept).alias("bad_rows")), counts


def load_trips(
    spark: SparkSession,
    root: str,
    parquet_dir: str,
    table: str,
    rejects_table: str | None = None,
    *,
    pattern: str = DEFAULT_PATTERN,
    table_path: str | None = None,
    rejects_path: str | None = None,
    tap_dir: str | None = None,
    tap_fraction: float | None = None,
    detect_types: bool = False,
    run_id: str | None = None,
    by_header: bool = False,
) -> LoadReport:
    """Load every file under ``root`` matching ``pattern``; see the module docstring.

    ``root`` is a folder or a glob such as ``s3a://bucket/trips/*.csv``; file paths
    in the rejects are relative to its fixed folder.

    ``tap_dir`` asks for a JSON text copy of the loaded records (all of them, or
    a ``tap_fraction`` sample) for inspection. With ``detect_types`` a new table takes its
    column types from the loaded rows; later loads follow the table's types without it.
    Without a ``run_id`` every call adds its rows to the table. ``by_header`` takes each file's
    columns in the order that its header names, for the price of one more pass for the headers.
    """
    lines = landing_lines(spark, root, pattern)
    split = split_data_lines(lines)
    if by_header:
        split = fields_by_header(split, lines.where("is_first").select("file_path", "fields"))
    report = load_lines(
        split, parquet_dir, table, rejects_table, table_path=table_path, rejects_path=rejects_path,
        tap_dir=tap_dir, tap_fraction=tap_fraction, detect_types=detect_types, run_id=run_id,
    )
    return replace(report, files=len(lines.inputFiles()))


def load_lines(
    split: DataFrame,
    parquet_dir: str,
    table: str,
    rejects_table: str | None = None,
    *,
    table_path: str | None = None,
    rejects_path: str | None = None,
    tap_dir: str | None = None,
    tap_fraction: float | None = None,
    detect_types: bool = False,
    run_id: str | None = None,
) -> LoadReport:
    """``load_trips`` for data lines that are already chosen and split; the report leaves out the files."""
    counted, counts = observed(split)
    written, switch_folder = stage_folder(conform(project_trips(counted.where(is_kept()))), parquet_dir)
    stats = counts.get
    switches = [stage_load(written, table, run_id, table_path, detect_types)]
    if rejects_table is not None:
        rejects = quarantine(split)
        if int(stats.get("bad_rows", 0)) == 0:
            # Nothing was rejected: replace the table without reading the files again.
            rejects = rejects.limit(0)
        switches.append(stage_table(rejects, rejects_table, rejects_path))
    if tap_dir is not None:
        record_tap(written, tap_dir, tap_fraction)
    # The folder goes last: the other outputs may still read the rows where they were written.
    for switch in [*switches, switch_folder]:
        switch()
    return LoadReport(0, int(stats.get("good_rows", 0)), int(stats.get("bad_rows", 0)))


def run_with_retry(job: Callable[[], LoadReport], retries: int = 1, delay_seconds: float = 300.0) -> LoadReport:
    """Run ``job``; after a failure wait ``delay_seconds`` and rerun it, up to ``retries`` times."""
    attempt = 0
    while True:
        try:
            return job()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            time.sleep(delay_seconds)


def scheduled_daily_load(
    spark: SparkSession,
    root: str,
    parquet_dir: str,
    table: str,
    *,
    pattern: str = DEFAULT_PATTERN,
    table_path: str | None = None,
    retries: int = 1,
    retry_delay_seconds: float = 300.0,
    run_id: str | None = None,
) -> LoadReport:
    """One scheduled run of the full load: every file present is loaded and appended again.

    This is the append-everything daily run: the Parquet folder is replaced,
    and the table grows by every file present on each run, so a file left in
    place is counted once per run. ``load_new_files`` is the incremental
    alternative that loads each file once. A retry replaces what the failed attempt left.
    """
    run_id = run_id or uuid.uuid4().hex
    return run_with_retry(
        lambda: load_trips(spark, root, parquet_dir, table, pattern=pattern, table_path=table_path, run_id=run_id),
        retries=retries,
        delay_seconds=retry_delay_seconds,
    )


def row_counts(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row: lines kept and rejected by a load of ``root``, blank lines counted as rejects."""
    return line_counts(split_data_lines(landing_lines(spark, root, pattern)))


def file_load_summary(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Per delivered file, lines kept and rejected after its header; header-only files give zeros."""
    split = landing_lines(spark, root, pattern)
    data = ~F.col("is_first")
    return split.groupBy("file_path").agg(
        F.count_if(data & is_kept()).cast("bigint").alias("good_rows"),
        F.count_if(data & ~is_kept()).cast("bigint").alias("bad_rows"),
    )


def quarantine_rejects(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    table_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Rejected lines with file, field count and reason; written to ``table`` when given."""
    rejects = quarantine(split_data_lines(landing_lines(spark, root, pattern)))
    if table is None:
        return rejects
    write_table(rejects, table, table_path)
    return spark.table(table)


def raw_revenue_by_payment_type(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Trips and revenue per payment type straight from the raw files."""
    split = split_data_lines(landing_lines(spark, root, pattern))
    trips = project_trips(split.where(is_kept()))
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), revenue("total_amount").alias("revenue")
    )


def header_mismatch_files(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Files whose first line is not the expected 19-column header, with that line."""
    lines = landing_lines(spark, root, pattern)
    return lines.where(F.col("is_first") & (F.col("line") != EXPECTED_HEADER)).select(
        "file_path", F.col("line").alias("header")
    )


@dataclass(frozen=True)
class CheckedLoad:
    """``files`` has a row per file: file_path, passed, reason (NULL if it passed) and loaded_rows."""

    report: LoadReport
    files: DataFrame


def checked_load(
    spark: SparkSession, root: str, parquet_dir: str, table: str, rejects_table: str | None = None,
    *, pattern: str = DEFAULT_PATTERN, **options,
) -> CheckedLoad:
    """Check the first line of every file, then load only the files that pass, as ``load_trips`` does.

    A file passes if it starts with the exact 19-column header. The verdicts are written before any
    row is loaded and stay below ``spark.checkpoint.dir``; zero-byte files have no header and fail.
    """
    lines = landing_lines(spark, root, pattern)
    headers = lines.where("is_first").select("file_path", F.col("line").alias("header"))
    passed = F.coalesce(F.col("header") == EXPECTED_HEADER, F.lit(False))
    reason = F.when(F.col("header").isNull(), "empty file").when(~passed, "header does not name the 19 trip columns in order")
    verdicts_path = work_dir(spark, "file-checks")
    present_files(spark, root, pattern).join(headers, "file_path", "left").select(
        "file_path", passed.alias("passed"), reason.alias("reason")
    ).write.parquet(verdicts_path)
    verdicts = spark.read.schema("file_path string, passed boolean, reason string").parquet(verdicts_path)
    good_files = verdicts.where("passed").select("file_path")
    chosen = split_data_lines(lines).join(broadcast_if_small(good_files, good_files.count(), 500), "file_path", "left_semi")
    report = load_lines(chosen, parquet_dir, table, rejects_table, **options)
    loaded = chosen.where(is_kept()).groupBy("file_path").agg(F.count(F.lit(1)).alias("loaded_rows"))
    files = verdicts.join(loaded, "file_path", "left").withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0)))
    return CheckedLoad(replace(report, files=good_files.count()), files)


def table_differences(delivered: DataFrame, table: DataFrame) -> DataFrame:
    """The distinct rows that two bags of trips hold in different numbers: ``file_rows`` and ``table_rows``.

    Rows compare on all columns of ``table``; NULL equals NULL and NaN equals NaN. Copies are
    counted within each task first, and one shuffle brings both sides' counts together.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = cast_to(delivered, table.schema).select("*", one.alias("file_rows"), none.alias("table_rows")).union(
        table.select("*", none.alias("file_rows"), one.alias("table_rows"))
    )
    return (
        both.groupBy(*table.columns)
        .agg(F.sum("file_rows").alias("file_rows"), F.sum("table_rows").alias("table_rows"))
        .where("file_rows <> table_rows")
    )


def reconcile_table_with_files(spark: SparkSession, root: str, table: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The trips that ``table`` holds more or less often than the files below ``root`` give them."""
    kept = split_data_lines(landing_lines(spark, root, pattern)).where(is_kept())
    return table_differences(project_trips(kept), spark.table(table))
