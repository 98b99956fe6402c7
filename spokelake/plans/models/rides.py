"""Ride-level models, trained on rides before a cutoff and used to score rides at or after it.

Each ride is described by a few low-cardinality features. Training rides with identical features are aggregated
into one weighted row, so every ride contributes while the fit iterates over a table of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
    when,
    zeroifnull,
)

from spokelake.functions.calendar import is_weekend, timestamp_ntz_lit
from spokelake.functions.geo import haversine_distance_m
from spokelake.functions.values import normalize_category
from spokelake.operators.rides import (
    POSITIONS,
    located_rides,
    timed_rides,
    with_positions,
)
from spokelake.operators.skew import join_totals
from spokelake.schemas import RIDER_TYPES
from spokelake.session import materialize, materialize_with_metrics
from spokelake.sources.tables import read_trips

TRAINING_CUTOFF = datetime(2025, 10, 1)

# Enough L2 regularization to keep constant or collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-4
# Values outside these ranges are outliers caused by improperly docked bikes or bad coordinates.
_DURATION_RANGE_SECONDS = (30, 3 * 3600)
_DISTANCE_RANGE_METRES = (100, 30_000)
# Pseudo-count of rides that smooths each station's casual share toward the network-wide share.
_STATION_PRIOR = 20
_BYTES_PER_STATION = 128


def _held(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _round_to_step(value: Column, step: float) -> Column:
    return rint(value / step) * step


def _null_safe_flags(**conditions: Column) -> dict[str, Column]:
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def _build_start_features(distance_step: float) -> dict[str, Column]:
    """Build the features available at ride start, assuming the distance to the destination (``metres``) is known."""
    metres, hour, (min_m, max_m) = (
        col("metres"),
        F.hour("started_at"),
        _DISTANCE_RANGE_METRES,
    )
    return {
        "log_metres": when(
            metres.between(min_m, max_m),
            _round_to_step(ln(metres / min_m), distance_step),
        ).otherwise(0.0),
        **_null_safe_flags(
            back_at_start=metres < 1,
            known_distance=metres <= max_m,
            electric=normalize_category("rideable_type") == "electric_bike",
            weekend=is_weekend("started_at"),
            morning=hour.between(5, 9),
            midday=hour.between(10, 15),
        ),
    }


def _fit_linear_model(
    rides: DataFrame, feature_cols: Collection[str], family: str, default: float
) -> Column:
    """Fit a generalized linear model to rides with a ``label`` and return its prediction as a column expression."""
    groups = (
        rides.dropna(subset=["label"])
        .groupBy(*feature_cols)
        .agg(avg("label").alias("label"), count("*").alias("n"))
    )
    groups, metrics = materialize_with_metrics(
        groups, "training-groups", lowest=F.min("label"), highest=F.max("label")
    )
    if metrics["lowest"] == metrics["highest"]:
        return lit(default if metrics["lowest"] is None else metrics["lowest"])
    features = [col(name).cast("double") for name in feature_cols]
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="n", regParam=_RIDGE_PENALTY, tol=1e-2
    )
    model = estimator.fit(
        groups.withColumn("features", array_to_vector(array(*features)))
    )
    score = sum(
        (value * float(weight) for value, weight in zip(features, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-score)) if family == "binomial" else score


def _build_examples(
    rides: DataFrame, cut_off: datetime, label: Column, columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``columns`` for each ride, populating ``label`` before the cutoff and ``ride_id`` at or after it."""
    is_holdout = col("started_at") >= timestamp_ntz_lit(cut_off)
    return rides.withColumn(
        "metres", haversine_distance_m(col("start"), col("end"))
    ).select(
        "city",
        when(is_holdout, col("ride_id")).alias("ride_id"),
        when(~is_holdout, label).alias("label"),
        *(value.alias(name) for name, value in columns.items()),
    )


def ride_duration_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each ride at or after ``cut_off`` using linear regression on log duration."""
    features = {
        **_build_start_features(distance_step=0.02),
        **_null_safe_flags(casual=normalize_category("member_casual") == "casual"),
    }
    seconds, (log_min, log_max) = col("duration_s").cast("double"), map(
        math.log, _DURATION_RANGE_SECONDS
    )
    trips = located_rides(read_trips(spark, data_dir), "rideable_type", "member_casual")
    examples = _build_examples(
        trips,
        cut_off,
        _held(ln(seconds), log_min, log_max),
        {"actual_s": seconds, **features},
    )
    rides = materialize(examples, "ride-traits")
    log_seconds = _held(
        _fit_linear_model(rides, features, "gaussian", default=(log_min + log_max) / 2),
        log_min,
        log_max,
    )
    holdout_rides = rides.filter(col("ride_id").isNotNull())
    return holdout_rides.select(
        "city", "ride_id", "actual_s", exp(log_seconds).alias("predicted_s")
    )


def rider_type_classifier(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a casual rider for each ride at or after ``cut_off`` using logistic regression.

    The features cover the ride's time, pace and bike type, and the casual share of training rides from its station.
    """
    month = F.month("started_at")
    rider_type = normalize_category("member_casual")
    features = {
        **_build_start_features(distance_step=0.2),
        **_null_safe_flags(summer=month.between(5, 9)),
        "log_seconds": _round_to_step(
            ln(_held(col("duration_s").cast("double"), *_DURATION_RANGE_SECONDS)), 0.2
        ),
    }
    is_casual = when(rider_type.isin(*RIDER_TYPES), rider_type == "casual")
    trips = timed_rides(
        read_trips(spark, data_dir),
        "rideable_type",
        "start_station_id",
        *POSITIONS,
        "member_casual",
    )
    columns = {
        "is_casual": is_casual,
        "station_id": col("start_station_id"),
        **features,
    }
    rides, metrics = materialize_with_metrics(
        _build_examples(
            with_positions(trips), cut_off, is_casual.cast("double"), columns
        ),
        "ride-traits",
        casual_share=(count_if(col("label") == 1) + 1) / (count("label") + 2),
    )
    rides = _with_station_log_odds(rides, metrics["casual_share"])
    p_casual = _fit_linear_model(
        rides, [*features, "station_odds"], "binomial", default=metrics["casual_share"]
    )
    return rides.filter(col("ride_id").isNotNull()).select(
        "city", "ride_id", "is_casual", p_casual.alias("p_casual")
    )


def _with_station_log_odds(rides: DataFrame, casual_share: float) -> DataFrame:
    """Target-encode the start station as log odds of a casual rider, excluding the ride's own label (leave-one-out)."""
    # Wrap the join key in a struct to make the join null-safe for rides without a station ID.
    rides = rides.withColumns(
        {"station": struct("station_id"), "place": monotonically_increasing_id()}
    )
    aggregates = (
        F.sum("label").alias("casual"),
        count("label").alias("labelled"),
        count("*").alias("rides"),
    )
    row_bytes = 2 * zeroifnull(octet_length("station.station_id")) + _BYTES_PER_STATION
    casual_count = (
        zeroifnull("casual") - zeroifnull("label") + _STATION_PRIOR * casual_share
    )
    labelled_count = (
        col("labelled") - col("label").isNotNull().cast("int") + _STATION_PRIOR
    )
    joined = join_totals(
        rides,
        rides.groupBy("station").agg(*aggregates),
        "station",
        "rides",
        "place",
        row_bytes,
    )
    return joined.withColumn(
        "station_odds",
        _round_to_step(ln(casual_count / (labelled_count - casual_count)), 0.5),
    )
