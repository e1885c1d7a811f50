"""Continuous versions of the load and the dashboard reports.

Every stream here is restartable from its checkpoint and writes through a sink
that commits each micro-batch once:

* append-only outputs (loaded trips, late trips, first-seen lines, closed
  hourly windows) use the streaming Parquet file sink;
* running aggregates (revenue per payment type, trips per day) keep their
  totals in checkpointed state and, after each batch, rewrite only the
  partitions of the keys that batch changed; replaying a batch rewrites the
  same values.

The building blocks (``kept_trip_lines``, ``late_split``, ``first_seen_lines``,
``running_revenue_by_payment_type``, ``running_daily_trips``,
``hourly_pickups_windowed``) turn a streaming DataFrame into the result stream;
``run_append`` and ``run_upsert`` start it with a checkpoint, by default with an
``availableNow`` trigger (process what is there, then stop), and a long-running
deployment passes another trigger such as ``{"processingTime": "1 minute"}``.
The ``(spark, data_dir)`` functions run each stream over the tables of a data
folder and return what the sink holds afterwards.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.money import revenue
from farebox.functions.times import seconds_between, wallclock_or_null
from farebox.operators.loading import is_kept, project_trips, table_lines, with_fields
from farebox.operators.quality import PERIOD_END
from farebox.operators.trips import with_pickup
from farebox.plans.line_audits import KEPT_LINES_SQL, PROJECT_TRIPS_SQL, first_arrivals
from farebox.schema import LINE_SCHEMA, TRIP_SCHEMA
from farebox.session import work_dir
from farebox.sources.tables import table_path
from farebox.sources.file_record import FILE_AGE_LIMIT
from farebox.streaming.incremental import upsert_partitions

LATE_AFTER = "24 hours"
PERIOD_END_TIME = f"{PERIOD_END} 00:00:00"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB instead of executor memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ON_DISK_STATE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending the stream ``df`` to the Parquet folder ``path`` through the file sink."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def run_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append the stream ``df`` to the Parquet folder ``path`` and wait for the run to end."""
    start_append(df, path, checkpoint, trigger).awaitTermination()


def run_upsert(df: DataFrame, path: str, key: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the aggregate stream ``df`` in the folder ``path``, partitioned by ``key``;
    each batch rewrites the partitions of the keys it changed."""
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: upsert_partitions(batch, path, key))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def stream_source(path: str) -> str:
    """``path`` as a one-name glob: a stream source must be rooted at a folder, and
    the glob lets a table stored as a single file be streamed like a folder."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "{" + name + "}")


def stream_trip_rows(spark: SparkSession, path: str) -> DataFrame:
    """Trip rows of the Parquet table at ``path`` as a stream."""
    return spark.readStream.schema(TRIP_SCHEMA).option("maxFileAge", FILE_AGE_LIMIT).parquet(stream_source(path))


def stream_line_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivery lines (``file_path, line_no, line``) of the Parquet table at ``path`` as a stream."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", FILE_AGE_LIMIT).parquet(stream_source(path))


# --- loading lines -----------------------------------------------------------------------


def kept_trip_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no`` and the 19 trip columns of kept data lines."""
    split = with_fields(table_lines(lines))
    return project_trips(split.where(is_kept()), keep=("file_path", "line_no"))


def lines_to_table_query(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Load a stream of raw lines into the trip table folder ``table_dir``."""
    run_append(kept_trip_lines(lines), table_dir, checkpoint, trigger)


def stream_trip_lines_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_lines`` into a trip table and return the table once the stream is processed."""
    out = work_dir(spark, "stream-trip-table")
    lines_to_table_query(stream_line_rows(spark, table_path(data_dir, "trip_lines")), out, out + "-checkpoint")
    return spark.read.parquet(out)


# The trip table a stream of all trip_lines rows leaves behind.
STREAM_TRIP_LINES_TO_TABLE_SQL = PROJECT_TRIPS_SQL


def late_split(lines: DataFrame, first_arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept lines split into (late, on time) by pickup more than a day before the file's first arrival.

    ``first_arrivals`` is a static table of one row per file; the stream is
    joined with it batch by batch.
    """
    trips = kept_trip_lines(lines).withColumn("pickup_ts", wallclock_or_null(F.col("tpep_pickup_datetime")))
    joined = trips.join(first_arrivals, "file_path", "left")
    late = F.col("pickup_ts") < F.col("first_arrived_at") - F.expr(f"INTERVAL {LATE_AFTER}")
    late = F.coalesce(late, F.lit(False))
    late_rows = joined.where(late).select("file_path", "line_no", "pickup_ts", "first_arrived_at")
    on_time = joined.where(~late).drop("pickup_ts", "first_arrived_at")
    return late_rows, on_time


def stream_late_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_lines``; late trips go to a late table, the rest to the trip table. Returns the late table."""
    base = work_dir(spark, "stream-late")
    lines = stream_line_rows(spark, table_path(data_dir, "trip_lines"))
    late, on_time = late_split(lines, first_arrivals(spark, data_dir))
    queries = [
        start_append(late, posixpath.join(base, "late"), posixpath.join(base, "checkpoint-late")),
        start_append(on_time, posixpath.join(base, "trips"), posixpath.join(base, "checkpoint-trips")),
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(posixpath.join(base, "late"))


# Kept lines picked up more than a day before their file's first arrival.
STREAM_LATE_TRIP_QUARANTINE_SQL = f"""WITH {KEPT_LINES_SQL},
arrivals AS (SELECT file_path, min(arrived_at) AS first_arrived_at FROM landing_files GROUP BY file_path),
timed AS (
  SELECT file_path, line_no,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup_ts
  FROM kept_lines)
SELECT t.file_path, t.line_no, t.pickup_ts, a.first_arrived_at
FROM timed t JOIN arrivals a ON t.file_path = a.file_path
WHERE t.pickup_ts < a.first_arrived_at - INTERVAL 24 HOURS"""


ON_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_seen_lines(lines: DataFrame) -> DataFrame:
    """Data lines emitted only the first time their text is seen.

    The state holds every text seen: start the stream with ``state_on_disk``.
    """
    data = lines.where(F.col("line_no") > 1).select(F.regexp_replace("line", r"\r\z", "").alias("line"))
    return data.dropDuplicates(["line"])


# Each data-line text once.
STREAM_DEDUPE_LINES_SQL = (
    "SELECT DISTINCT regexp_replace(line, '\\r$', '') AS line FROM trip_lines WHERE line_no > 1"
)


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``trip_lines`` keeping each line text once; returns the distinct texts."""
    out = work_dir(spark, "stream-dedupe")
    with state_on_disk(spark):
        query = start_append(first_seen_lines(stream_line_rows(spark, table_path(data_dir, "trip_lines"))), out, out + "-checkpoint")
    query.awaitTermination()
    return spark.read.parquet(out)


# --- running reports -------------------------------------------------------------------------


def running_revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"), revenue("total_amount").alias("revenue"))


def stream_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep revenue per payment type current over a stream of trip rows; returns the final table."""
    out = work_dir(spark, "stream-revenue")
    report = running_revenue_by_payment_type(stream_trip_rows(spark, table_path(data_dir, "trip_records")))
    run_upsert(report, out, "payment_type", out + "-checkpoint")
    return spark.read.schema("trips bigint, revenue double, payment_type bigint").parquet(out).select(
        "payment_type", "trips", "revenue"
    )


def running_daily_trips(trips: DataFrame) -> DataFrame:
    return with_pickup(trips).groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))


def stream_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips per pickup date current over a stream of trip rows; late rows update their date."""
    out = work_dir(spark, "stream-daily")
    report = running_daily_trips(stream_trip_rows(spark, table_path(data_dir, "trip_records")))
    run_upsert(report, out, "trip_date", out + "-checkpoint")
    return spark.read.schema("trips bigint, trip_date date").parquet(out).select("trip_date", "trips")


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(wallclock: F.Column) -> F.Column:
    """A wall-clock time as the instant with the same UTC reading, for event-time operators."""
    return F.timestamp_seconds(seconds_between(_epoch(), wallclock))


def _as_wallclock(instant: F.Column) -> F.Column:
    return _epoch() + F.make_dt_interval(secs=F.unix_seconds(instant))


def future_pickups(trips: DataFrame, latest: str) -> DataFrame:
    """Trips whose pickup time lies after ``latest`` (``yyyy-MM-dd HH:mm:ss``): meters with a wrong clock."""
    return trips.where(wallclock_or_null(F.col("tpep_pickup_datetime")) > F.lit(latest).cast("timestamp_ntz"))


def hourly_pickups_windowed(trips: DataFrame, latest: str, lateness: str = "2 hours") -> DataFrame:
    """Pickups per one-hour event-time window; rows older than the watermark are dropped.

    The watermark trails the latest pickup seen by ``lateness``; a window is
    emitted once the watermark passes its end, and rows arriving for a window
    already closed are discarded. Pickups after ``latest`` are not counted and do not
    move the watermark, which would close every window before them; ``future_pickups`` has them.
    """
    pickup = wallclock_or_null(F.col("tpep_pickup_datetime"))
    counts = (
        trips.where(pickup <= F.lit(latest).cast("timestamp_ntz"))
        .select(_as_instant(pickup).alias("event_time"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.select(
        _as_wallclock(F.col("window.start")).alias("window_start"),
        _as_wallclock(F.col("window.end")).alias("window_end"),
        "trips",
    )


def stream_hourly_pickups_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup windows closed by the watermark over a stream of trip rows.

    Pickups after the period that the trips belong to go to a table beside the windows.
    """
    out = work_dir(spark, "stream-hourly")
    trips = stream_trip_rows(spark, table_path(data_dir, "trip_records"))
    queries = [
        start_append(hourly_pickups_windowed(trips, PERIOD_END_TIME), out, out + "-checkpoint"),
        start_append(future_pickups(trips, PERIOD_END_TIME), out + "-future", out + "-future-checkpoint"),
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(out)

