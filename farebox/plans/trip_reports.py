"""Reports over the loaded trip table of a data folder.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/trip_records.parquet``
(and lookup tables where needed) and returns the report as a DataFrame with the
columns and types its docstring names. The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality, reports
from farebox.operators.trips import with_times
from farebox.schema import TRIP_COLUMNS
from farebox.sinks.writers import record_lines
from farebox.sources.tables import payment_labels, rate_codes, trip_records

# --- SQL building blocks ---------------------------------------------------------

_WALLCLOCK = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _parsed(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_WALLCLOCK}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


# Trips with a valid pickup time and their calendar keys.
TIMED_TRIPS_SQL = f"""timed AS (
  SELECT *,
         CAST(pickup_ts AS DATE) AS trip_date,
         CAST(hour(pickup_ts) AS BIGINT) AS pickup_hour,
         CAST(isodow(pickup_ts) AS BIGINT) AS weekday,
         CAST(date_trunc('week', pickup_ts) AS DATE) AS week_start,
         CAST(date_trunc('month', pickup_ts) AS DATE) AS month_start
  FROM (SELECT *, {_parsed('tpep_pickup_datetime')} AS pickup_ts FROM trip_records)
  WHERE pickup_ts IS NOT NULL)"""

# Revenue: amounts rounded to cents, NULL, NaN and infinity skipped.
REVENUE_SQL = (
    "CAST(sum(CASE WHEN isfinite(total_amount) THEN CAST(total_amount AS DECIMAL(30,2)) END) AS DOUBLE)"
)


def _trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_records(spark, data_dir)


# --- revenue -----------------------------------------------------------------------

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM trip_records GROUP BY payment_type"""


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, trips, revenue`` per payment code, NULL its own row."""
    return reports.revenue_by_payment_type(_trips_table(spark, data_dir))


REVENUE_BY_PAYMENT_LABEL_SQL = f"""
SELECT r.payment_type, l.payment_label, r.trips, r.revenue
FROM ({REVENUE_BY_PAYMENT_TYPE_SQL}) r
LEFT JOIN payment_labels l ON r.payment_type = l.payment_type"""


def revenue_by_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, payment_label, trips, revenue``; codes without a name get NULL."""
    return reports.revenue_by_payment_label(_trips_table(spark, data_dir), payment_labels(spark, data_dir))


REVENUE_BY_PAYMENT_AND_RATECODE_SQL = f"""
SELECT r.RatecodeID, c.rate_label, r.payment_type, r.trips, r.revenue
FROM (SELECT RatecodeID, payment_type, count(*) AS trips, {REVENUE_SQL} AS revenue
      FROM trip_records GROUP BY RatecodeID, payment_type) r
LEFT JOIN rate_codes c ON r.RatecodeID = c.RatecodeID"""


def revenue_by_payment_and_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RatecodeID, rate_label, payment_type, trips, revenue`` per ride segment and payment code."""
    return reports.revenue_by_payment_and_ratecode(_trips_table(spark, data_dir), rate_codes(spark, data_dir))


REVENUE_BY_PAYMENT_MONTH_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT month_start, payment_type, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM timed GROUP BY month_start, payment_type"""


def revenue_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month_start, payment_type, trips, revenue`` per pickup month."""
    return reports.revenue_by_payment_month(_trips_table(spark, data_dir))


DAILY_REVENUE_BY_PAYMENT_TYPE_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT trip_date, payment_type, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM timed GROUP BY trip_date, payment_type"""


def daily_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, payment_type, trips, revenue`` per pickup day."""
    return reports.daily_revenue_by_payment_type(_trips_table(spark, data_dir))


VENDOR_DAILY_VOLUME_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT trip_date, VendorID, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM timed GROUP BY trip_date, VendorID"""


def vendor_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, VendorID, trips, revenue`` per pickup day and vendor."""
    return reports.vendor_daily_volume(_trips_table(spark, data_dir))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT weekday, pickup_hour, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM timed GROUP BY weekday, pickup_hour"""


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``weekday, pickup_hour, trips, revenue``, weekday 1 Monday to 7 Sunday."""
    return reports.weekday_hour_heatmap(_trips_table(spark, data_dir))


REVENUE_SHARE_SQL = f"""
WITH r AS ({REVENUE_BY_PAYMENT_TYPE_SQL})
SELECT payment_type, trips, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS revenue_share,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM r"""


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, trips, revenue, revenue_share, revenue_rank``."""
    return reports.payment_revenue_share(_trips_table(spark, data_dir))


REVENUE_ROLLUP_VENDOR_PAYMENT_SQL = f"""
SELECT CAST(CASE grouping(VendorID, payment_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS BIGINT)
         AS grouping_level,
       VendorID, payment_type, count(*) AS trips, {REVENUE_SQL} AS revenue
FROM trip_records GROUP BY ROLLUP (VendorID, payment_type)"""


def revenue_rollup_vendor_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grouping_level, VendorID, payment_type, trips, revenue``: pairs, vendor subtotals, total."""
    return reports.revenue_rollup_vendor_payment(_trips_table(spark, data_dir))


TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips,
       count(*) FILTER (WHERE NOT isnan(tip_amount) AND tip_amount > 0) AS tipped_trips,
       sum(tip_amount) FILTER (WHERE isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0)
         / sum(fare_amount) FILTER (WHERE isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0)
         AS tip_rate
FROM trip_records GROUP BY payment_type"""


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, trips, tipped_trips, tip_rate``."""
    return reports.tip_rate_by_payment_type(_trips_table(spark, data_dir))


UNLABELED_PAYMENT_CODES_SQL = """
SELECT payment_type, count(*) AS trips FROM trip_records t
WHERE NOT EXISTS (SELECT 1 FROM payment_labels l WHERE l.payment_type = t.payment_type)
GROUP BY payment_type"""


def unlabeled_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, trips`` for codes with no display name, NULL included."""
    return reports.unlabeled_payment_codes(_trips_table(spark, data_dir), payment_labels(spark, data_dir))


FARE_PER_MILE_BY_HOUR_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT pickup_hour, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM timed
WHERE isfinite(fare_amount) AND isfinite(trip_distance) AND fare_amount > 0 AND trip_distance > 0
GROUP BY pickup_hour"""


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_hour, trips, fare_per_mile`` of priced trips per pickup hour."""
    return reports.fare_per_mile_by_hour(_trips_table(spark, data_dir))


REVENUE_BY_VENDOR_AND_RATECODE_SQL = f"""
SELECT r.RatecodeID, c.rate_label, r.VendorID, r.trips, r.revenue
FROM (SELECT RatecodeID, VendorID, count(*) AS trips, {REVENUE_SQL} AS revenue
      FROM trip_records GROUP BY RatecodeID, VendorID) r
LEFT JOIN rate_codes c ON r.RatecodeID = c.RatecodeID"""


def revenue_by_vendor_and_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RatecodeID, rate_label, VendorID, trips, revenue`` per ride segment and vendor."""
    return reports.revenue_by_vendor_and_ratecode(_trips_table(spark, data_dir), rate_codes(spark, data_dir))


# --- trip trends ---------------------------------------------------------------------

DAILY_TRIP_TREND_SQL = f"WITH {TIMED_TRIPS_SQL} SELECT trip_date, count(*) AS trips FROM timed GROUP BY trip_date"


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, trips``: one row per date with pickups."""
    return reports.daily_trip_trend(_trips_table(spark, data_dir))


WEEKLY_TRIP_TREND_SQL = f"WITH {TIMED_TRIPS_SQL} SELECT week_start, count(*) AS trips FROM timed GROUP BY week_start"


def weekly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``week_start, trips``; weeks start on Monday."""
    return reports.weekly_trip_trend(_trips_table(spark, data_dir))


MONTHLY_TRIP_TREND_SQL = (
    f"WITH {TIMED_TRIPS_SQL} SELECT month_start, count(*) AS trips FROM timed GROUP BY month_start"
)


def monthly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month_start, trips``."""
    return reports.monthly_trip_trend(_trips_table(spark, data_dir))


PICKUPS_BY_HOUR_SQL = f"WITH {TIMED_TRIPS_SQL} SELECT pickup_hour, count(*) AS trips FROM timed GROUP BY pickup_hour"


def pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_hour, trips`` for hours 0-23 with pickups."""
    return reports.pickups_by_hour(_trips_table(spark, data_dir))


PEAK_PICKUP_HOURS_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT pickup_hour, count(*) AS trips FROM timed GROUP BY pickup_hour
ORDER BY trips DESC, pickup_hour LIMIT 3"""


def peak_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_hour, trips``: the three busiest hours, earlier hour first on ties."""
    return reports.peak_pickup_hours(_trips_table(spark, data_dir))


WEEKDAY_WEEKEND_TRIPS_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT weekday >= 6 AS is_weekend, count(*) AS trips, count(DISTINCT trip_date) AS days,
       count(*) / count(DISTINCT trip_date) AS trips_per_day
FROM timed GROUP BY weekday >= 6"""


def weekday_weekend_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_weekend, trips, days, trips_per_day``."""
    return reports.weekday_weekend_trips(_trips_table(spark, data_dir))


TRIPS_BY_WEEKDAY_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT weekday, count(*) AS trips, count(DISTINCT trip_date) AS days,
       count(*) / count(DISTINCT trip_date) AS trips_per_day
FROM timed GROUP BY weekday"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """``weekday, trips, days, trips_per_day``, weekday 1 Monday to 7 Sunday."""
    return reports.trips_by_weekday(_trips_table(spark, data_dir))


PEAK_HOURS_BY_MONTH_SQL = f"""
WITH {TIMED_TRIPS_SQL},
c AS (SELECT month_start, pickup_hour, count(*) AS trips FROM timed GROUP BY month_start, pickup_hour)
SELECT * FROM (
  SELECT month_start, pickup_hour, trips,
         CAST(row_number() OVER (PARTITION BY month_start ORDER BY trips DESC, pickup_hour) AS BIGINT)
           AS hour_rank
  FROM c) WHERE hour_rank <= 3"""


def peak_hours_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month_start, pickup_hour, trips, hour_rank``: the top three hours of each month."""
    return reports.peak_hours_by_month(_trips_table(spark, data_dir))


TOP_HOURS_PER_WEEKDAY_SQL = f"""
WITH {TIMED_TRIPS_SQL},
c AS (SELECT weekday, pickup_hour, count(*) AS trips FROM timed GROUP BY weekday, pickup_hour)
SELECT * FROM (
  SELECT weekday, pickup_hour, trips,
         CAST(row_number() OVER (PARTITION BY weekday ORDER BY trips DESC, pickup_hour) AS BIGINT)
           AS hour_rank
  FROM c) WHERE hour_rank <= 3"""


def top_hours_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """``weekday, pickup_hour, trips, hour_rank``: the top three hours of each weekday."""
    return reports.top_hours_per_weekday(_trips_table(spark, data_dir))


PAYMENT_MIX_DAILY_SHARE_SQL = f"""
WITH {TIMED_TRIPS_SQL},
c AS (SELECT trip_date, payment_type, count(*) AS trips FROM timed GROUP BY trip_date, payment_type)
SELECT trip_date, payment_type, trips, trips / sum(trips) OVER (PARTITION BY trip_date) AS trip_share
FROM c"""


def payment_mix_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, payment_type, trips, trip_share`` of the day's trips."""
    return reports.payment_mix_daily_share(_trips_table(spark, data_dir))


DAILY_TRIPS_MOVING_AVERAGE_SQL = f"""
WITH {TIMED_TRIPS_SQL},
d AS (SELECT trip_date, count(*) AS trips FROM timed GROUP BY trip_date)
SELECT a.trip_date, a.trips,
       (SELECT sum(b.trips) FROM d b WHERE b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date) / 7.0
         AS trips_7d_avg
FROM d a"""


def daily_trips_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, trips, trips_7d_avg`` over the seven calendar days ending on the date."""
    return reports.daily_trips_moving_average(_trips_table(spark, data_dir))


DAILY_TRIP_CHANGE_SQL = f"""
WITH {TIMED_TRIPS_SQL},
d AS (SELECT trip_date, count(*) AS trips FROM timed GROUP BY trip_date)
SELECT a.trip_date, a.trips, b.trips AS prev_day_trips, a.trips - b.trips AS change
FROM d a LEFT JOIN d b ON b.trip_date = a.trip_date - 1"""


def daily_trip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, trips, prev_day_trips, change`` against the calendar day before."""
    return reports.daily_trip_change(_trips_table(spark, data_dir))


CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH {TIMED_TRIPS_SQL},
d AS (SELECT trip_date, {REVENUE_SQL} AS revenue FROM timed GROUP BY trip_date)
SELECT trip_date, revenue,
       sum(revenue) OVER (ORDER BY trip_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM d"""


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, revenue, cumulative_revenue``."""
    return reports.cumulative_daily_revenue(_trips_table(spark, data_dir))


TOP_REVENUE_DAYS_SQL = f"""
WITH {TIMED_TRIPS_SQL},
d AS (SELECT trip_date, count(*) AS trips, {REVENUE_SQL} AS revenue FROM timed GROUP BY trip_date)
SELECT trip_date, trips, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, trip_date) AS BIGINT) AS revenue_rank
FROM d WHERE revenue IS NOT NULL ORDER BY revenue DESC, trip_date LIMIT 10"""


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, trips, revenue, revenue_rank``: the ten highest-revenue days."""
    return reports.top_revenue_days(_trips_table(spark, data_dir))


MONTHLY_KPI_SUMMARY_SQL = f"""
WITH {TIMED_TRIPS_SQL}
SELECT month_start, count(*) AS trips, {REVENUE_SQL} AS revenue,
       avg(fare_amount) FILTER (WHERE isfinite(fare_amount)) AS avg_fare,
       avg(trip_distance) FILTER (WHERE isfinite(trip_distance)) AS avg_distance,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share
FROM timed GROUP BY month_start"""


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month_start, trips, revenue, avg_fare, avg_distance, card_share``."""
    return reports.monthly_kpi_summary(_trips_table(spark, data_dir))


TRIP_DURATION_BY_HOUR_SQL = f"""
WITH {TIMED_TRIPS_SQL},
t AS (SELECT pickup_hour, date_diff('second', pickup_ts, {_parsed('tpep_dropoff_datetime')}) AS seconds
      FROM timed)
SELECT pickup_hour, count(*) AS timed_trips, avg(seconds) / 60.0 AS avg_minutes,
       quantile_cont(seconds, 0.5) / 60.0 AS median_minutes
FROM t WHERE seconds >= 0 GROUP BY pickup_hour"""


def trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_hour, timed_trips, avg_minutes, median_minutes`` of trips with both times."""
    return reports.trip_duration_by_hour(_trips_table(spark, data_dir))


_CELLS_SQL = """cells AS (
  SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x,
         CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y, count(*) AS trips
  FROM trip_records
  WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
    AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
  GROUP BY 1, 2)"""

PICKUP_GRID_HOTSPOTS_SQL = f"""
WITH {_CELLS_SQL}
SELECT cell_x, cell_y, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, cell_x, cell_y) AS BIGINT) AS cell_rank
FROM cells ORDER BY trips DESC, cell_x, cell_y LIMIT 20"""


def pickup_grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cell_x, cell_y, trips, cell_rank``: the twenty busiest 0.01-degree pickup cells."""
    return reports.pickup_grid_hotspots(_trips_table(spark, data_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share
FROM trip_records GROUP BY passenger_count"""


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``passenger_count, trips, trip_share``."""
    return reports.passenger_count_distribution(_trips_table(spark, data_dir))


# --- data quality ----------------------------------------------------------------------

_ALL = ", ".join(TRIP_COLUMNS)

DEDUPE_TRIP_RECORDS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM trip_records GROUP BY ALL"


def dedupe_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 columns of each distinct row plus ``copies``."""
    return quality.dedupe(_trips_table(spark, data_dir))


DUPLICATE_COPIES_BY_DAY_SQL = f"""
WITH {TIMED_TRIPS_SQL},
g AS (SELECT trip_date, {_ALL}, count(*) AS copies FROM timed GROUP BY ALL)
SELECT trip_date, CAST(sum(copies) AS BIGINT) AS trips, count(*) AS distinct_trips,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM g GROUP BY trip_date"""


def duplicate_copies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_date, trips, distinct_trips, extra_copies``."""
    return quality.duplicate_copies_by_day(_trips_table(spark, data_dir))


FARE_RECONCILIATION_SQL = """
WITH c AS (
  SELECT payment_type,
         isfinite(fare_amount) AND isfinite(extra) AND isfinite(mta_tax) AND isfinite(tip_amount)
           AND isfinite(tolls_amount) AND isfinite(improvement_surcharge) AND isfinite(total_amount)
           AS checked,
         total_amount - (0.0 + fare_amount + extra + mta_tax + tip_amount + tolls_amount
                         + improvement_surcharge) AS diff
  FROM trip_records)
SELECT payment_type, count(*) FILTER (WHERE checked) AS checked,
       count(*) FILTER (WHERE checked AND abs(diff) > 0.005) AS mismatched,
       coalesce(sum(diff) FILTER (WHERE checked AND abs(diff) > 0.005), 0.0) AS mismatch_amount
FROM c GROUP BY payment_type"""


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``payment_type, checked, mismatched, mismatch_amount``."""
    return quality.fare_reconciliation(_trips_table(spark, data_dir))


IMPLAUSIBLE_TRIP_AUDIT_SQL = f"""
WITH t AS (SELECT *, {_parsed('tpep_pickup_datetime')} AS p, {_parsed('tpep_dropoff_datetime')} AS d
           FROM trip_records),
c AS (SELECT
  count(*) FILTER (WHERE p IS NULL) AS unparseable_pickup,
  count(*) FILTER (WHERE p < TIMESTAMP '2016-01-01' OR p >= TIMESTAMP '2016-07-01') AS pickup_outside_period,
  count(*) FILTER (WHERE d < p) AS dropoff_before_pickup,
  count(*) FILTER (WHERE pickup_longitude = 0 AND pickup_latitude = 0) AS zero_pickup_point,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE passenger_count = 0) AS no_passengers
  FROM t)
SELECT rule, rows FROM c UNPIVOT (rows FOR rule IN (
  unparseable_pickup, pickup_outside_period, dropoff_before_pickup, zero_pickup_point,
  zero_distance, negative_total, no_passengers))"""


def implausible_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule, rows`` for the seven plausibility rules."""
    return quality.implausible_trips(_trips_table(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, nulls, empty_texts, nans, distinct_values`` per trip column."""
    return quality.column_profile(_trips_table(spark, data_dir))


def _profile_sql() -> str:
    parts = []
    for name in TRIP_COLUMNS:
        dtype_is_text = name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag")
        dtype_is_int = name in ("VendorID", "passenger_count", "RatecodeID", "payment_type")
        empty = f"count(*) FILTER (WHERE {name} = '')" if dtype_is_text else "0"
        nans = "0" if dtype_is_text or dtype_is_int else f"count(*) FILTER (WHERE isnan({name}))"
        distinct = (
            f"count(DISTINCT {name}) FILTER (WHERE NOT isnan({name})) + "
            f"CASE WHEN count(*) FILTER (WHERE isnan({name})) > 0 THEN 1 ELSE 0 END"
            if not (dtype_is_text or dtype_is_int)
            else f"count(DISTINCT {name})"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"CAST({empty} AS BIGINT) AS empty_texts, CAST({nans} AS BIGINT) AS nans, "
            f"CAST({distinct} AS BIGINT) AS distinct_values FROM trip_records"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 trip columns plus ``pickup_ts`` and ``dropoff_ts`` (``timestamp_ntz``)."""
    return with_times(_trips_table(spark, data_dir))


PARSE_TIMESTAMPS_SQL = f"""
SELECT *, {_parsed('tpep_pickup_datetime')} AS pickup_ts, {_parsed('tpep_dropoff_datetime')} AS dropoff_ts
FROM trip_records"""


def detect_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, detected_type`` for each trip column."""
    return quality.detect_schema(_trips_table(spark, data_dir))


def _detect_sql() -> str:
    parts = []
    for name in TRIP_COLUMNS:
        if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"):
            kind = (
                f"CASE WHEN count(*) FILTER (WHERE {name} <> '') > 0 AND "
                f"count(*) FILTER (WHERE {name} <> '' AND ({_parsed(name)}) IS NULL) = 0 "
                f"THEN 'timestamp_ntz' ELSE 'string' END"
            )
        elif name in ("VendorID", "passenger_count", "RatecodeID", "payment_type"):
            kind = "'bigint'"
        else:
            kind = "'double'"
        source = " FROM trip_records" if "count(" in kind else ""
        parts.append(f"SELECT '{name}' AS column_name, {kind} AS detected_type{source}")
    return "\nUNION ALL ".join(parts)


DETECT_SCHEMA_SQL = _detect_sql()


def record_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record``: each trip row as one line of JSON text."""
    return record_lines(_trips_table(spark, data_dir))


