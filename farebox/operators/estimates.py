"""Approximate answers for quick looks at very large trip tables.

* ``approx_distinct_points``: HyperLogLog++ distinct count of pickup points;
* ``approx_fare_quantiles``: median and 90th percentile fare per pickup hour
  from mergeable quantile summaries (Greenwald-Khanna), one per hour;
* ``sampled_revenue``: revenue per payment type from an independent random
  sample of the rows, scaled up by the inverse of the sampling fraction;
* ``heavy_hitter_cells``: pickup cells holding more than a given share of all
  trips.

All of them aggregate partially inside each task and merge small sketches, so
their memory does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import cents, finite_or_null
from farebox.operators.reports import pickup_cells
from farebox.operators.trips import with_pickup

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01

# Quantile summaries keep rank error within 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct_points(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``distinct_points_estimate``: distinct (longitude, latitude) pairs where both are known."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    point = F.struct(lon, lat)
    return (
        trips.where(lon.isNotNull() & lat.isNotNull())
        .agg(F.approx_count_distinct(point, rsd).cast("double").alias("distinct_points_estimate"))
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``pickup_hour, fare_p50, fare_p90`` over finite fares of trips with a pickup time."""
    fare = finite_or_null(F.col("fare_amount"))
    timed = with_pickup(trips).where(fare.isNotNull())
    q = F.percentile_approx(F.col("fare_amount"), [0.5, 0.9], accuracy)
    return timed.groupBy("pickup_hour").agg(q.alias("q")).select(
        "pickup_hour", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")
    )


def sampled_revenue(trips: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """``payment_type, revenue_estimate`` from a Bernoulli sample of ``fraction`` of the rows."""
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("payment_type").agg(
        (F.sum(cents(F.col("total_amount"))).cast("double") / fraction).alias("revenue_estimate")
    )


def heavy_hitter_cells(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """``cell_x, cell_y, trips_estimate`` of pickup cells with more than ``share`` of located trips.

    Cell counts are aggregated inside each task before the shuffle, so the
    busiest cell costs one partial row per task. The number of located trips
    is a scalar subquery, evaluated once and used as a constant.
    """
    cells = pickup_cells(trips)
    total = cells.select(F.sum("trips")).scalar()
    return cells.where(F.col("trips") > total * share).select(
        "cell_x", "cell_y", F.col("trips").cast("double").alias("trips_estimate")
    )
