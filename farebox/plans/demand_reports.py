"""Demand reports over the trip table of a data folder, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import demand
from farebox.plans.trip_reports import TIMED_TRIPS_SQL
from farebox.sources.tables import trip_records

_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _time_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_TIME}') THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"


_TIMES_SQL = f"""times AS (
  SELECT *, {_time_sql('tpep_pickup_datetime')} AS p, {_time_sql('tpep_dropoff_datetime')} AS d FROM trip_records)"""


def _place_sql(end: str) -> str:
    x, y = f"{end}_longitude", f"{end}_latitude"
    return f"isfinite({x}) AND isfinite({y}) AND NOT ({x} = 0 AND {y} = 0)"


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment of each date, and when that was first so."""
    return demand.peak_trips_in_progress(trip_records(spark, data_dir))


# Every moment at which a trip begins, and each midnight, with the trips that span it.
PEAK_TRIPS_IN_PROGRESS_SQL = f"""WITH {_TIMES_SQL},
spans AS (SELECT p, d FROM times WHERE d > p),
moments AS (SELECT p AS moment FROM spans UNION SELECT date_trunc('day', p)::TIMESTAMP FROM spans),
counts AS (SELECT moment, (SELECT count(*) FROM spans WHERE p <= moment) - (SELECT count(*) FROM spans WHERE d <= moment) AS n
           FROM moments)
SELECT moment::DATE AS trip_date, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM counts GROUP BY 1"""


def taxi_supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and their difference per place and hour of day."""
    return demand.taxi_supply_balance(trip_records(spark, data_dir))


def _end_sql(end: str, time: str, pickups: int) -> str:
    return (
        f"SELECT CAST(floor({end}_longitude * 100) AS BIGINT) AS cell_x, CAST(floor({end}_latitude * 100) AS BIGINT) AS cell_y, "
        f"CAST(hour({time}) AS BIGINT) AS hour_of_day, {pickups} AS is_pickup FROM times WHERE {time} IS NOT NULL AND {_place_sql(end)}"
    )


TAXI_SUPPLY_BALANCE_SQL = f"""WITH {_TIMES_SQL},
ends AS ({_end_sql('pickup', 'p', 1)} UNION ALL {_end_sql('dropoff', 'd', 0)})
SELECT cell_x, cell_y, hour_of_day, count(*) FILTER (WHERE is_pickup = 1) AS pickups,
       count(*) FILTER (WHERE is_pickup = 0) AS dropoffs, dropoffs - pickups AS surplus
FROM ends GROUP BY ALL"""


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's trips against the median of the same weekday in the weeks around it."""
    return demand.unusual_demand_days(trip_records(spark, data_dir))


UNUSUAL_DEMAND_DAYS_SQL = f"""WITH {TIMED_TRIPS_SQL},
days AS (SELECT trip_date, count(*) AS trips FROM timed GROUP BY trip_date),
around AS (SELECT a.trip_date, median(b.trips) AS usual_trips FROM days a JOIN days b
           ON abs(date_diff('day', a.trip_date, b.trip_date)) IN (7, 14, 21, 28) GROUP BY a.trip_date)
SELECT trip_date, trips, usual_trips, trips / usual_trips AS demand_ratio FROM days LEFT JOIN around USING (trip_date)"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and median travel time between places, by direction."""
    return demand.origin_destination_flows(trip_records(spark, data_dir))


ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH {_TIMES_SQL}
SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS from_x, CAST(floor(pickup_latitude * 100) AS BIGINT) AS from_y,
       CAST(floor(dropoff_longitude * 100) AS BIGINT) AS to_x, CAST(floor(dropoff_latitude * 100) AS BIGINT) AS to_y,
       count(*) AS trips, median(CASE WHEN d >= p THEN date_diff('second', p, d) / 60 END) AS median_minutes
FROM times WHERE {_place_sql('pickup')} AND {_place_sql('dropoff')} GROUP BY 1, 2, 3, 4"""
