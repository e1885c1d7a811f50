"""Dashboard reports: revenue by payment method, trip trends and peak hours.

Every report is a grouped aggregate over the trip table. Spark aggregates each
partition first and shuffles only the partial results, so a key holding a large
share of the rows (payment type 1, rate code 1, one airport pickup point) costs
one partial row per task, not a hot reducer. Rankings, shares and running
totals are computed over the aggregated rows only, which are bounded by the
number of groups (days, hours, payment codes), never by the number of trips.

Conventions shared by all reports:

* ``trips`` counts rows, repeated rows included;
* revenue is summed in exact cents (see ``farebox.functions.money``);
* a NULL key (payment type, vendor, rate code) is a group of its own;
* day, hour and weekday come from the parsed pickup time, and rows whose
  pickup time does not parse are left out of time-based reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.money import finite_or_null, revenue
from farebox.functions.times import seconds_between, wallclock_or_null
from farebox.operators.trips import with_pickup


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _revenue() -> Column:
    return revenue("total_amount").alias("revenue")


def revenue_by(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., trips, revenue``."""
    return trips.groupBy(*keys).agg(_trips(), _revenue())


def revenue_by_payment_type(
    trips: DataFrame, by: Sequence[str] = (), labels: DataFrame | None = None
) -> DataFrame:
    """Trips and revenue per payment type, optionally within ``by`` segments (such as
    ``RatecodeID`` or ``month_start``) and with ``payment_label`` from ``labels``."""
    report = revenue_by(trips, [*by, "payment_type"])
    if labels is None:
        return report
    labelled = with_labels(report, labels, "payment_type", "payment_label")
    return labelled.select(*by, "payment_type", "payment_label", "trips", "revenue")


def with_labels(report: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Attach display names; codes without a name (and NULL codes) get NULL.

    The lookup joins the aggregated report, a few rows per code, so the join
    never touches trip rows.
    """
    names = labels.select(F.col(key), F.col(label))
    return report.join(names, on=key, how="left")


def revenue_by_payment_label(trips: DataFrame, payment_labels: DataFrame) -> DataFrame:
    return revenue_by_payment_type(trips, labels=payment_labels)


def revenue_by_payment_and_ratecode(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    report = revenue_by_payment_type(trips, by=["RatecodeID"])
    labelled = with_labels(report, rate_codes, "RatecodeID", "rate_label")
    return labelled.select("RatecodeID", "rate_label", "payment_type", "trips", "revenue")


def revenue_by_payment_month(trips: DataFrame) -> DataFrame:
    return revenue_by(with_pickup(trips), ["month_start", "payment_type"])


def daily_revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    return revenue_by(with_pickup(trips), ["trip_date", "payment_type"])


def vendor_daily_volume(trips: DataFrame) -> DataFrame:
    return revenue_by(with_pickup(trips), ["trip_date", "VendorID"])


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    return revenue_by(with_pickup(trips), ["weekday", "pickup_hour"])


def trips_per(trips: DataFrame, grain: str) -> DataFrame:
    """Trips per ``grain`` of pickup: ``trip_date``, ``week_start``, ``month_start``,
    ``pickup_hour`` or ``weekday``."""
    return with_pickup(trips).groupBy(grain).agg(_trips())


GRAINS = {"day": "trip_date", "week": "week_start", "month": "month_start"}


def daily_trip_trend(trips: DataFrame, grain: str = "day") -> DataFrame:
    """Trips per pickup day (or per ``week`` starting Monday, or per ``month``)."""
    return trips_per(trips, GRAINS[grain])


def weekly_trip_trend(trips: DataFrame) -> DataFrame:
    return daily_trip_trend(trips, "week")


def monthly_trip_trend(trips: DataFrame) -> DataFrame:
    return daily_trip_trend(trips, "month")


def pickups_by_hour(trips: DataFrame) -> DataFrame:
    return trips_per(trips, "pickup_hour")


def _per_day_demand(trips: DataFrame, group: Column, name: str) -> DataFrame:
    daily = with_pickup(trips).groupBy("trip_date", group.alias(name)).agg(_trips())
    return daily.groupBy(name).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("days"),
    ).withColumn("trips_per_day", F.col("trips") / F.col("days"))


def weekday_weekend_trips(trips: DataFrame) -> DataFrame:
    """Trips, days with pickups and trips per day, weekend (Sat, Sun) against weekdays."""
    return _per_day_demand(trips, F.col("weekday") >= 6, "is_weekend")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips, days with pickups and trips per day for each weekday, 1 Monday to 7 Sunday."""
    return _per_day_demand(trips, F.col("weekday"), "weekday")


def top_k(report: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_name: str) -> DataFrame:
    """Keep the first ``k`` rows of each ``partition`` in ``order``, numbered 1..k."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return report.withColumn(rank_name, F.row_number().over(window).cast("bigint")).where(
        F.col(rank_name) <= k
    )


def peak_pickup_hours(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup hours; on equal trips the earlier hour wins."""
    return pickups_by_hour(trips).orderBy(F.desc("trips"), "pickup_hour").limit(k)


def peak_hours_by_month(trips: DataFrame, k: int = 3) -> DataFrame:
    counts = with_pickup(trips).groupBy("month_start", "pickup_hour").agg(_trips())
    return top_k(counts, ["month_start"], [F.desc("trips"), F.col("pickup_hour")], k, "hour_rank")


def top_hours_per_weekday(trips: DataFrame, k: int = 3) -> DataFrame:
    counts = with_pickup(trips).groupBy("weekday", "pickup_hour").agg(_trips())
    return top_k(counts, ["weekday"], [F.desc("trips"), F.col("pickup_hour")], k, "hour_rank")


def revenue_share(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's share of revenue and its revenue rank within ``by``.

    The share divides by the sum of the non-NULL group revenues (NULL when the
    group's revenue is NULL or the sum is 0). The rank is 1 + the number of
    groups with strictly higher revenue; NULL revenues rank last, tied.
    """
    total = F.sum("revenue").over(Window.partitionBy(*by))
    order = Window.partitionBy(*by).orderBy(F.desc_nulls_last("revenue"))
    return report.withColumns(
        {
            "revenue_share": F.when(total != 0, F.col("revenue") / total),
            "revenue_rank": F.rank().over(order).cast("bigint"),
        }
    )


def payment_revenue_share(trips: DataFrame) -> DataFrame:
    return revenue_share(revenue_by_payment_type(trips))


def payment_mix_daily_share(trips: DataFrame) -> DataFrame:
    daily = with_pickup(trips).groupBy("trip_date", "payment_type").agg(_trips())
    day_total = F.sum("trips").over(Window.partitionBy("trip_date"))
    return daily.withColumn("trip_share", F.col("trips") / day_total)


def _daily(trips: DataFrame) -> DataFrame:
    return with_pickup(trips).groupBy("trip_date").agg(_trips(), _revenue())


def _spread_daily(trips: DataFrame, days: int) -> DataFrame:
    """Daily trips spread forward: each date's count is repeated on the ``days`` dates
    from it onwards, tagged with ``offset`` (0 on the date itself)."""
    daily = _daily(trips).select("trip_date", "trips")
    return daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "trip_date", "trips"
    ).select(F.date_add("trip_date", F.col("offset")).alias("trip_date"), "offset", "trips")


def _on_offset(offset: int) -> Column:
    return F.max(F.when(F.col("offset") == offset, F.col("trips")))


def daily_trips_moving_average(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per date and the mean of the ``days`` calendar days ending on it (missing days are 0).

    Each daily row is spread to the ``days`` dates it contributes to and summed
    per target date in one aggregate; a date's own count is its offset-0 entry.
    A fixed fan-out over daily rows, with no self-join and no global window.
    """
    spread = _spread_daily(trips, days).groupBy("trip_date").agg(
        _on_offset(0).alias("trips"), F.sum("trips").alias("window_trips")
    )
    return spread.where(F.col("trips").isNotNull()).select(
        "trip_date", "trips", (F.col("window_trips") / F.lit(days)).alias("trips_7d_avg")
    )


def daily_trip_change(trips: DataFrame) -> DataFrame:
    """Trips per date, the trips of the day before (NULL without pickups) and the change."""
    spread = _spread_daily(trips, 2).groupBy("trip_date").agg(
        _on_offset(0).alias("trips"), _on_offset(1).alias("prev_day_trips")
    )
    return spread.where(F.col("trips").isNotNull()).withColumn(
        "change", F.col("trips") - F.col("prev_day_trips")
    )


def cumulative_daily_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per date and the running total of all dates up to it.

    The running total is a window over the daily rows (one per date with
    pickups), which are few however many trips there are.
    """
    daily = _daily(trips).select("trip_date", "revenue")
    running = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(running))


def top_revenue_days(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the highest non-NULL revenue; the earlier date wins ties."""
    daily = _daily(trips).where(F.col("revenue").isNotNull())
    best = daily.orderBy(F.desc("revenue"), "trip_date").limit(k)
    rank = Window.orderBy(F.desc("revenue"), "trip_date")
    return best.withColumn("revenue_rank", F.row_number().over(rank).cast("bigint"))


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Trips, tipped trips and tips as a fraction of fares, per payment type."""
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    usable = finite_or_null(tip).isNotNull() & finite_or_null(fare).isNotNull() & (fare > 0)
    return trips.groupBy("payment_type").agg(
        _trips(),
        F.count_if(~F.isnan(tip) & (tip > 0)).cast("bigint").alias("tipped_trips"),
        (F.sum(F.when(usable, tip)) / F.sum(F.when(usable, fare))).alias("tip_rate"),
    )


def revenue_rollup_vendor_payment(trips: DataFrame) -> DataFrame:
    """Revenue per (vendor, payment type), per vendor and overall, with ``grouping_level`` 0, 1, 2."""
    rolled = trips.rollup("VendorID", "payment_type").agg(
        F.grouping_id().alias("gid"), _trips(), _revenue()
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("bigint")
    return rolled.select(level.alias("grouping_level"), "VendorID", "payment_type", "trips", "revenue")


def trip_duration_by_hour(trips: DataFrame) -> DataFrame:
    """Timed trips, mean and exact median duration in minutes, per pickup hour.

    The exact median is Spark's ``median``, which keeps a count per distinct
    value: durations are whole seconds, so its state is bounded by the range of
    durations, not by the number of trips.
    """
    timed = with_pickup(trips).withColumn(
        "dropoff_ts", wallclock_or_null(F.col("tpep_dropoff_datetime"))
    ).where(F.col("dropoff_ts").isNotNull() & (F.col("dropoff_ts") >= F.col("pickup_ts")))
    seconds = seconds_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (
        timed.withColumn("seconds", seconds)
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            (F.avg("seconds") / 60.0).alias("avg_minutes"),
            (F.median("seconds") / 60.0).alias("median_minutes"),
        )
    )


def pickup_cells(trips: DataFrame) -> DataFrame:
    """Trips per 0.01-degree pickup cell, leaving out unknown and (0, 0) pickups."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    located = (
        finite_or_null(lon).isNotNull()
        & finite_or_null(lat).isNotNull()
        & ~((lon == 0) & (lat == 0))
    )
    return (
        trips.where(located)
        .select(
            F.floor(lon * 100).cast("bigint").alias("cell_x"),
            F.floor(lat * 100).cast("bigint").alias("cell_y"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(_trips())
    )


def pickup_grid_hotspots(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup cells; ties go to the smaller ``cell_x``, then ``cell_y``."""
    order = [F.desc("trips"), F.col("cell_x"), F.col("cell_y")]
    best = pickup_cells(trips).orderBy(*order).limit(k)
    return best.withColumn("cell_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("passenger_count").agg(_trips())
    return counts.withColumn("trip_share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def monthly_kpi_summary(trips: DataFrame) -> DataFrame:
    return with_pickup(trips).groupBy("month_start").agg(
        _trips(),
        _revenue(),
        F.avg(finite_or_null(F.col("fare_amount"))).alias("avg_fare"),
        F.avg(finite_or_null(F.col("trip_distance"))).alias("avg_distance"),
        (F.count_if(F.col("payment_type") == 1) / F.count(F.lit(1))).alias("card_share"),
    )


def unlabeled_payment_codes(trips: DataFrame, payment_labels: DataFrame) -> DataFrame:
    """Payment codes in use that have no display name (NULL included), with their trips."""
    counts = trips.groupBy("payment_type").agg(_trips())
    return counts.join(payment_labels.select("payment_type"), "payment_type", "left_anti")


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    """``pickup_hour, trips, fare_per_mile``: fares over distance for trips with both
    finite and positive, per pickup hour, to see when rides cost the most per mile."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    priced = finite_or_null(fare).isNotNull() & finite_or_null(dist).isNotNull() & (fare > 0) & (dist > 0)
    return (
        with_pickup(trips)
        .where(priced)
        .groupBy("pickup_hour")
        .agg(_trips(), (F.sum(fare) / F.sum(dist)).alias("fare_per_mile"))
    )


def revenue_by_vendor_and_ratecode(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """``RatecodeID, rate_label, VendorID, trips, revenue``: each meter vendor's revenue
    within each ride segment."""
    report = revenue_by(trips, ["RatecodeID", "VendorID"])
    labelled = with_labels(report, rate_codes, "RatecodeID", "rate_label")
    return labelled.select("RatecodeID", "rate_label", "VendorID", "trips", "revenue")
