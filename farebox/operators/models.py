"""Learned views of the trip table: hotspots, demand forecast, tips and fare anomalies.

* ``pickup_hotspots``: k-means over pickup points (Spark ML), the cluster
  centres with their trip counts, to guide where drivers wait;
* ``daily_forecast``: trips per day for the next two weeks from a linear
  trend plus a day-of-week effect fitted on the daily series;
* ``fit_tips`` and ``with_expected_tip``: a linear model of the tip of card-paid
  trips from fare, distance, pickup hour, weekday and place; ``tip_model``
  measures it on held-out trips;
* ``fare_anomalies``: each trip's fare against the typical fare of trips like
  it (distance band, duration band, rate code), as a robust z-score.

Training data for k-means and the tip model is the whole qualifying table;
Spark ML fits them with distributed passes. The forecast fits on the daily
series, one row per day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.money import finite_or_null, is_finite
from farebox.functions.times import iso_weekday, seconds_between, wallclock_or_null
from farebox.operators.trips import with_pickup


def pickup_points(trips: DataFrame) -> DataFrame:
    """``lon, lat`` of every pickup with a place; meters without a fix report (0, 0)."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    located = is_finite(lon) & is_finite(lat) & ~((lon == 0) & (lat == 0))
    return trips.where(located).select(lon.alias("lon"), lat.alias("lat"))


def pickup_hotspots(trips: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """``cluster_id, center_longitude, center_latitude, trips, converged``: k-means hotspots of pickups.

    The centres move until none moves by more than 0.0001 degrees; ``converged`` is
    false if ``max_iter`` passes were not enough for that. No pickups give no rows.
    """
    places = pickup_points(trips)
    if places.isEmpty():
        return trips.sparkSession.createDataFrame(
            [], "cluster_id bigint, center_longitude double, center_latitude double, trips bigint, converged boolean"
        )
    points = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(places)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-4, featuresCol="features", predictionCol="cluster").fit(points)
    centers = model.clusterCenters()
    assigned = model.transform(points).groupBy("cluster").agg(F.count(F.lit(1)).alias("trips"))
    lons = F.array(*[F.lit(float(c[0])) for c in centers])
    lats = F.array(*[F.lit(float(c[1])) for c in centers])
    return assigned.select(
        F.col("cluster").cast("bigint").alias("cluster_id"),
        F.element_at(lons, F.col("cluster") + 1).alias("center_longitude"),
        F.element_at(lats, F.col("cluster") + 1).alias("center_latitude"),
        "trips",
        F.lit(model.summary.numIter < max_iter).alias("converged"),
    )


def _history_end(daily: DataFrame) -> DataFrame:
    """One row, ``last``: the end of the unbroken run of days that holds the most trips.

    Clock errors leave single dates years away from the others; they do not move this end.
    """
    place = F.row_number().over(Window.orderBy("trip_date"))
    runs = daily.withColumn("run", F.date_sub("trip_date", place)).groupBy("run")
    ends = runs.agg(F.sum("trips").alias("trips"), F.max("trip_date").alias("last"))
    return ends.agg(F.max_by("last", F.struct("trips", "last")).alias("last"))


def daily_forecast(trips: DataFrame, horizon_days: int = 14) -> DataFrame:
    """``forecast_date, weekday, trips_forecast`` for the ``horizon_days`` after the history.

    The model is least squares on a day index (trend) and the weekday (one-hot). Every day
    counts by its trips, so stray dates from clock errors hardly bend the trend. A table
    without pickup times gives no rows.
    """
    spark = trips.sparkSession
    weekday = (iso_weekday(F.col("trip_date").cast("timestamp_ntz")) - 1).cast("double").alias("weekday_index")
    daily = with_pickup(trips).groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips")).persist()
    try:
        last_day = _history_end(daily).first()["last"]
        if last_day is None:
            return spark.createDataFrame([], "forecast_date date, weekday bigint, trips_forecast double")
        day_index = F.date_diff("trip_date", F.lit(last_day)).cast("double").alias("day_index")
        label = F.col("trips").cast("double")
        encoder = OneHotEncoder(inputCols=["weekday_index"], outputCols=["weekday_vec"], dropLast=False)
        assembler = VectorAssembler(inputCols=["day_index", "weekday_vec"], outputCol="features")
        fit = LinearRegression(regParam=1e-6, weightCol="weight")
        # The encoder learns the number of weekdays from the rows; a weightless week names them all.
        week = spark.range(7).select(
            F.lit(0.0).alias("day_index"), F.col("id").cast("double").alias("weekday_index"), F.lit(0.0).alias("label"), F.lit(0.0).alias("weight")
        )
        history = daily.select(day_index, weekday, label.alias("label"), label.alias("weight"))
        model = Pipeline(stages=[encoder, assembler, fit]).fit(history.union(week))
    finally:
        daily.unpersist()
    future = spark.range(1, horizon_days + 1).select(F.date_add(F.lit(last_day), F.col("id").cast("int")).alias("trip_date"))
    return model.transform(future.select("trip_date", day_index, weekday)).select(
        F.col("trip_date").alias("forecast_date"),
        (F.col("weekday_index") + 1).cast("bigint").alias("weekday"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("trips_forecast"),
    )


TIP_FEATURES = ["fare_amount", "trip_distance", "pickup_hour", "weekday", "pickup_longitude", "pickup_latitude"]


def card_trips(trips: DataFrame) -> DataFrame:
    """Card-paid trips with finite fare, tip, distance and place, and a pickup time."""
    timed = with_pickup(trips).where(F.col("payment_type") == 1)
    usable = F.lit(True)
    for c in ["fare_amount", "tip_amount", "trip_distance", "pickup_longitude", "pickup_latitude"]:
        usable = usable & finite_or_null(F.col(c)).isNotNull()
    return timed.where(usable).select(
        *[F.col(c).cast("double").alias(c) for c in TIP_FEATURES], F.col("tip_amount").alias("label")
    )


def _fit_tips(card: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=TIP_FEATURES, outputCol="features")
    regression = LinearRegression(regParam=0.01, elasticNetParam=0.0, predictionCol="expected_tip")
    return Pipeline(stages=[assembler, regression]).fit(card)


def fit_tips(trips: DataFrame) -> PipelineModel:
    """A model of the tip of card-paid trips, for ``with_expected_tip``; it can be saved and loaded."""
    return _fit_tips(card_trips(trips))


def with_expected_tip(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """The trips that have all of the model's inputs, with their ``expected_tip``."""
    usable = F.lit(True)
    for c in ["fare_amount", "trip_distance", "pickup_longitude", "pickup_latitude"]:
        usable = usable & finite_or_null(F.col(c)).isNotNull()
    return model.transform(with_pickup(trips).where(usable)).select(*trips.columns, "expected_tip")


def tip_model(trips: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """``metric, value``: held-out RMSE, MAE and R² of the tip model, plus the RMSE of
    always predicting the mean tip, and the train and test sizes.

    A trip's inputs decide whether it is held out, so repeated rows never fall on both sides.
    """
    share = F.pmod(F.xxhash64(*TIP_FEATURES), F.lit(10_000)) < int(test_fraction * 10_000)
    data = card_trips(trips).withColumn("held_out", share)
    scored = _fit_tips(data.where(~share)).transform(data)
    held, error, label = F.col("held_out"), F.col("label") - F.col("expected_tip"), F.col("label")
    sums = scored.agg(
        F.count_if(held).cast("double").alias("test_rows"),
        F.count_if(~held).cast("double").alias("train_rows"),
        F.avg(F.when(held, error * error)).alias("squared"),
        F.avg(F.when(held, F.abs(error))).alias("absolute"),
        F.avg(F.when(~held, label)).alias("train_mean"),
        F.avg(F.when(held, label)).alias("test_mean"),
        F.var_pop(F.when(held, label)).alias("variance"),
    )
    from_mean = F.col("variance") + (F.col("test_mean") - F.col("train_mean")) ** 2
    metrics = {
        "test_rmse": F.sqrt("squared"),
        "test_mae": F.col("absolute"),
        "test_r2": 1 - F.try_divide(F.col("squared"), F.col("variance")),
        "test_rmse_mean_baseline": F.sqrt(from_mean),
        "train_rows": F.col("train_rows"),
        "test_rows": F.col("test_rows"),
    }
    return sums.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in metrics.items()])))


BANDS_PER_DOUBLING = 4
UNKNOWN_BAND, NEGATIVE_BAND = -2, -1


def _band(value: Column) -> Column:
    """Logarithmic band of ``value``; negative and missing values have bands of their own."""
    band = F.floor(F.log2(value + 1) * BANDS_PER_DOUBLING)
    return F.when(value.isNull(), UNKNOWN_BAND).when(value < 0, NEGATIVE_BAND).otherwise(band).cast("bigint")


PEER_WEIGHT = 30


def fare_anomalies(trips: DataFrame, peer_weight: float = PEER_WEIGHT) -> DataFrame:
    """Every trip with ``expected_fare`` (the typical fare of its peers), ``peers`` and ``anomaly_score``.

    Peers share the distance band, the duration band and the rate code; a missing value is a
    band or code like any other. Their median fare and spread are blended with those of the
    wider groups around them (all rate codes, then all durations, then all trips), which count
    as ``peer_weight`` trips: a trip alone in its group is measured by the wider ones. The
    score is the distance from the expected fare in units of the spread (interquartile range
    scaled to a standard deviation, at least 50 cents). Only a trip without a finite fare has none.

    One rollup of mergeable quantile summaries gives all levels. The table joined back to the
    trips has one row per pair of bands and rate code, so Spark broadcasts it.
    """
    pickup, dropoff = wallclock_or_null(F.col("tpep_pickup_datetime")), wallclock_or_null(F.col("tpep_dropoff_datetime"))
    fare = finite_or_null(F.col("fare_amount"))
    bands = {
        "distance_band": _band(finite_or_null(F.col("trip_distance"))),
        "duration_band": _band(seconds_between(pickup, dropoff) / 60.0),
    }
    quartiles = F.col("q")
    stats = (
        trips.select(fare.alias("fare"), F.col("RatecodeID").alias("code"), *[c.alias(n) for n, c in bands.items()])
        .where("fare is not null")
        .rollup("distance_band", "duration_band", "code")
        .agg(F.grouping_id().alias("level"), F.percentile_approx("fare", [0.25, 0.5, 0.75], 1000).alias("q"), F.count("*").alias("n"))
        .withColumn("typical", F.struct("n", quartiles[1].alias("fare"), ((quartiles[2] - quartiles[0]) / 1.349).alias("spread")))
    )
    # grouping_id: 0 = all three keys, 1 = both bands, 3 = distance band, 7 = all trips.
    around = {1: ["distance_band", "duration_band"], 3: ["distance_band"], 7: []}
    for level, keys in around.items():
        wider = F.max(F.when(F.col("level") == level, F.col("typical"))).over(Window.partitionBy(*keys))
        stats = stats.withColumn(f"typical_{level}", wider)

    def blended(name: str) -> Column:
        value = F.col(f"typical_7.{name}")
        for group in ("typical_3", "typical_1", "typical"):
            n = F.col(f"{group}.n")
            value = (n * F.col(f"{group}.{name}") + peer_weight * value) / (n + peer_weight)
        return value

    peers = stats.where("level = 0").select(
        F.col("distance_band").alias("peer_distance"),
        F.col("duration_band").alias("peer_duration"),
        "code",
        F.col("n").alias("peers"),
        blended("fare").alias("expected_fare"),
        F.greatest(blended("spread"), F.lit(0.5)).alias("spread"),
    )
    same = (
        (F.col("distance_band") == F.col("peer_distance"))
        & (F.col("duration_band") == F.col("peer_duration"))
        & F.col("RatecodeID").eqNullSafe(F.col("code"))
    )
    return trips.withColumns(bands).join(peers, same, "left").select(
        *trips.columns, "expected_fare", "peers", (F.abs(fare - F.col("expected_fare")) / F.col("spread")).alias("anomaly_score")
    )
