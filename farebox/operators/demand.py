"""Where and when taxis are needed: trips under way at once, flows between places, and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.times import seconds_between
from farebox.operators.trips import with_pickup, with_times

# A day is compared with the same weekday this many days before and after it.
COMPARED_DAYS = (-28, -21, -14, -7, 7, 14, 21, 28)


def _cell(degrees: Column) -> Column:
    """Number of the 0.01-degree step that holds a coordinate."""
    return F.floor(degrees * 100).cast("bigint")


def _is_place(longitude: Column, latitude: Column) -> Column:
    """True for finite coordinates that are not both 0; null counts as false where it is a condition."""
    infinity = F.lit(float("inf"))
    return (F.abs(longitude) < infinity) & (F.abs(latitude) < infinity) & ((longitude != 0) | (latitude != 0))


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """``trip_date, peak_trips, peak_at``: the most trips under way at one moment of each date with pickups.

    A trip is under way from its pickup up to, not including, its dropoff; trips without both times or
    without a dropoff after the pickup are left out.

    Pickups and dropoffs are first added up per second. Each date then finds its own highest point,
    counted from midnight, and only one row per date is left for the total that earlier dates carry over.
    """
    timed = with_times(trips.select("tpep_pickup_datetime", "tpep_dropoff_datetime")).where("dropoff_ts > pickup_ts")

    def event(at: Column, change: int, begins: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begins).alias("begins"))

    midnight = F.date_trunc("day", "pickup_ts").cast("timestamp_ntz")
    events = timed.select(
        F.inline(F.array(event(F.col("pickup_ts"), 1, 1), event(F.col("dropoff_ts"), -1, 0), event(midnight, 0, 0)))
    )
    seconds = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("begins").alias("begins"))
    in_date = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    dates = (
        seconds.withColumn("trip_date", F.col("at").cast("date"))
        .withColumn("since_midnight", F.sum("change").over(in_date))
        .groupBy("trip_date")
        .agg(
            F.min(F.struct((-F.col("since_midnight")).alias("below"), "at")).alias("peak"),
            F.sum("change").alias("change"),
            F.sum("begins").alias("begins"),
        )
    )
    earlier = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        dates.withColumn("peak_trips", carried - F.col("peak.below"))
        .where("begins > 0")
        .select("trip_date", "peak_trips", F.col("peak.at").alias("peak_at"))
    )


def taxi_supply_balance(trips: DataFrame) -> DataFrame:
    """Pickups and dropoffs per 0.01-degree cell and hour of day; ``surplus`` is dropoffs less pickups."""

    def end(kind: str, pickups: int, dropoffs: int) -> Column:
        longitude, latitude = F.col(f"{kind}_longitude"), F.col(f"{kind}_latitude")
        at = F.col(f"{kind}_ts")
        place = F.struct(
            _cell(longitude).alias("cell_x"),
            _cell(latitude).alias("cell_y"),
            F.hour(at).cast("bigint").alias("hour_of_day"),
            F.lit(pickups).cast("bigint").alias("pickups"),
            F.lit(dropoffs).cast("bigint").alias("dropoffs"),
        )
        return F.when(_is_place(longitude, latitude) & at.isNotNull(), place)

    ends = with_times(trips).select(F.explode(F.array(end("pickup", 1, 0), end("dropoff", 0, 1))).alias("end"))
    return (
        ends.where("end IS NOT NULL")
        .select("end.*")
        .groupBy("cell_x", "cell_y", "hour_of_day")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("surplus", F.col("dropoffs") - F.col("pickups"))
    )


def unusual_demand_days(trips: DataFrame) -> DataFrame:
    """``trip_date, trips, usual_trips, demand_ratio``: each date against the same weekday around it.

    The usual number is the median over the four weeks before and after, as far as those dates have trips.
    """
    days = with_pickup(trips).groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))
    shift = F.explode(F.array(*map(F.lit, COMPARED_DAYS)))
    around = days.select("trip_date", "trips", shift.alias("shift")).select(
        F.date_add("trip_date", F.col("shift")).alias("trip_date"), F.col("trips").alias("other_trips")
    )
    usual = around.groupBy("trip_date").agg(F.median("other_trips").alias("usual_trips"))
    return days.join(usual, "trip_date", "left").withColumn("demand_ratio", F.col("trips") / F.col("usual_trips"))


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Trips and median minutes between each two 0.01-degree cells, by direction."""
    from_x, from_y, to_x, to_y = map(F.col, ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"))
    minutes = F.when(F.col("dropoff_ts") >= F.col("pickup_ts"), seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")) / 60)
    return (
        with_times(trips.where(_is_place(from_x, from_y) & _is_place(to_x, to_y)))
        .groupBy(
            _cell(from_x).alias("from_x"), _cell(from_y).alias("from_y"), _cell(to_x).alias("to_x"), _cell(to_y).alias("to_y")
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.median(minutes).alias("median_minutes"))
    )
