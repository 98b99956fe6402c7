"""Daily demand models: a weather regression per city and a departure forecast per station."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    date_add,
    datediff,
    explode,
    least,
    lit,
    ln,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from spokelake.functions.calendar import day_of, is_weekend
from spokelake.operators.rides import departures
from spokelake.plans.gold.weather import days_with_weather
from spokelake.session import materialize_with_metrics
from spokelake.sources.tables import read_table, read_trips

# Predictors are treated as collinear if the determinant of their correlation matrix is below this value.
_SINGULARITY_TOLERANCE = 1e-12

_HORIZON_DAYS = 28
_YEAR_DAYS = 52 * 7
_HALF_LIFE_DAYS = 14
# Additive smoothing: pseudo-counts of departures that shrink ratios toward 1 when there are few rides.
_WEEKDAY_PRIOR = 5
_SEASON_PRIOR = 200


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each city's log daily rides on temperature, precipitation and a weekend flag using least squares.

    A single aggregation computes the means and covariances, and Cramer's rule solves for the coefficients.
    Coefficients are null when there is no unique solution, for example if it never rained.
    """
    predictors = {
        "per_degree": col("TMAX") / 10,
        "per_mm": col("PRCP") / 10,
        "weekend": is_weekend("day").cast("double"),
    }
    xs, y = list(predictors), "log_rides"
    moments = (
        days_with_weather(
            read_trips(spark, data_dir), read_table(spark, data_dir, "weather_year")
        )
        .withColumns({**predictors, y: ln("rides")})
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            *(avg(name).alias(f"mean_{name}") for name in (*xs, y)),
            *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in (*xs, y)),
            *(
                covar_pop(x, other).alias(f"{x}_with_{other}")
                for x in xs
                for other in (*xs, y)
            ),
            var_pop(y).alias("variance"),
        )
    )
    cov_xx = [[col(f"{x}_with_{other}") for other in xs] for x in xs]
    cov_xy = [col(f"{x}_with_{y}") for x in xs]
    determinant = _determinant(cov_xx)
    variance_product = cov_xx[0][0] * cov_xx[1][1] * cov_xx[2][2]
    is_full_rank = least(*(f"{x}_varies" for x in xs)) & (
        determinant > _SINGULARITY_TOLERANCE * variance_product
    )
    slopes = {
        x: when(
            is_full_rank,
            _determinant([*cov_xx[:index], cov_xy, *cov_xx[index + 1 :]]) / determinant,
        )
        for index, x in enumerate(xs)
    }
    intercept = col(f"mean_{y}") - sum(col(x) * col(f"mean_{x}") for x in xs)
    explained_variance = sum(col(x) * covariance for x, covariance in zip(xs, cov_xy))
    r2 = when(col(f"{y}_varies"), explained_variance / col("variance"))
    return moments.withColumns(slopes).select(
        "city", "days", intercept.alias("intercept"), *xs, r2.alias("r2")
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 2, 1)
) -> DataFrame:
    """Forecast each station's departures for the 28 days starting at ``first_day``, using only earlier rides.

    The forecast is the product of the station's exponentially weighted daily level, its day-of-week factor, and a
    network-wide seasonal factor from the same weeks a year earlier. For evaluation, ``actual`` holds the observed
    count and ``naive`` is a baseline that repeats the last known week.
    """
    day_offset, rides = col("ahead"), col("rides")
    daily_departures = (
        departures(
            read_trips(spark, data_dir).filter(col("ride_id").isNotNull()), "ride_id"
        )
        .groupBy(
            "station_id", datediff(day_of("started_at"), lit(first_day)).alias("ahead")
        )
        .agg(count_distinct("ride_id").alias("rides"))
    )

    def sum_if(condition: Column, value: Column = rides) -> Column:
        return zeroifnull(F.sum(when(condition, value)))

    is_past = day_offset < 0
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    prior_year_offset = day_offset + _YEAR_DAYS
    station_stats = daily_departures.groupBy("station_id").agg(
        sum_if(is_past).alias("history"),
        sum_if(is_past, rides * (1 - decay) * F.pow(lit(decay), -day_offset - 1)).alias(
            "level"
        ),
        array(
            *(
                sum_if(is_past & (pmod(day_offset, lit(7)) == weekday))
                for weekday in range(7)
            )
        ).alias("by_weekday"),
        sum_if(prior_year_offset.between(-_HORIZON_DAYS, -1)).alias("year_ago_before"),
        sum_if(prior_year_offset.between(0, _HORIZON_DAYS - 1)).alias("year_ago_after"),
        collect_list(
            when(day_offset.between(-7, _HORIZON_DAYS - 1), struct(day_offset, rides))
        ).alias("around"),
    )
    stations, network_totals = materialize_with_metrics(
        station_stats.filter(col("history") > 0).withColumn(
            "around", map_from_entries("around")
        ),
        "station-histories",
        before=F.sum("year_ago_before"),
        after=F.sum("year_ago_after"),
    )
    weekday = day_offset % 7
    weekday_factor = (
        7
        * (col("by_weekday")[weekday] + _WEEKDAY_PRIOR)
        / (col("history") + 7 * _WEEKDAY_PRIOR)
    )
    return stations.withColumn(
        "ahead", explode(sequence(lit(0), lit(_HORIZON_DAYS - 1)))
    ).select(
        "station_id",
        date_add(lit(first_day), day_offset).alias("day"),
        zeroifnull(try_element_at("around", day_offset)).alias("actual"),
        zeroifnull(try_element_at("around", weekday - 7)).alias("naive"),
        (
            col("level") * weekday_factor * _compute_seasonal_factor(**network_totals)
        ).alias("forecast"),
    )


def _compute_seasonal_factor(before: int | None, after: int | None) -> float:
    """Return last year's ratio between consecutive four-week periods, damped because it partly reflects weather."""
    if not before or not after:
        return 1.0
    return ((after + _SEASON_PRIOR) / (before + _SEASON_PRIOR)) ** 0.5
