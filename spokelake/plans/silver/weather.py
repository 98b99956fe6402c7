"""Typed weather tables: city station observations, daily metrics for all stations, and gap-filled time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from spokelake.cities import CITY_WEATHER_STATIONS
from spokelake.operators.observations import (
    METRIC_COLUMNS,
    daily_metrics,
    latest_observations,
)
from spokelake.schemas import SILVER_OBSERVATIONS_SCHEMA
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table


def silver_weather_stations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    stations: Sequence[str] = CITY_WEATHER_STATIONS,
) -> DataFrame:
    """Publish the stations' observations, typed and in the archive's units, as ``silver/weather_stations``."""
    weather = read_table(spark, data_dir, "weather_year").filter(
        col("station_id").isin(*stations)
    )
    observations = latest_observations(weather).withColumnRenamed(
        "day", "observation_date"
    )
    schema = StructType.fromDDL(SILVER_OBSERVATIONS_SCHEMA)
    return Lake.at(spark, lake_dir).publish(
        "silver", "weather_stations", observations.to(schema)
    )


def silver_weather_daily(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish one row per station and day, with a metric column per element, as ``silver/weather_daily``."""
    daily_weather = daily_metrics(
        read_table(spark, data_dir, "weather_year"), *METRIC_COLUMNS
    )
    return Lake.at(spark, lake_dir).publish("silver", "weather_daily", daily_weather)


def weather_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Linearly interpolate short gaps in each station's daily TMAX and TMIN, and mark longer gaps as 'missing'."""
    series_window = Window.partitionBy("station_id", "element").orderBy("day")
    days_to_next = coalesce(datediff(lead("day").over(series_window), "day"), lit(1))
    step = col("step")
    span = col("span")
    value = col("value")
    is_observed = step == 0
    is_short_gap = span - 1 <= max_gap_days
    interpolated = value + (col("next_value").cast("double") - value) * step / span
    return (
        latest_observations(
            read_table(spark, data_dir, "weather_year"), ("TMAX", "TMIN")
        )
        .withColumns(
            {"span": days_to_next, "next_value": lead(value).over(series_window)}
        )
        .withColumn("step", explode(sequence(lit(0), span - 1)))
        .select(
            "station_id",
            "element",
            date_add("day", step).alias("day"),
            (when(is_observed, value).when(is_short_gap, interpolated) / 10).alias(
                "value_c"
            ),
            when(is_observed, "observed")
            .when(is_short_gap, "filled")
            .otherwise("missing")
            .alias("origin"),
        )
    )
