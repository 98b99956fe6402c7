"""Ridership by weather conditions, and monthly weather summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    col,
    count,
    count_if,
    expr,
    floor,
    length,
    split,
    when,
)

from spokelake.functions.aggregates import rides_by_rider_type
from spokelake.functions.calendar import day_of, month_of
from spokelake.operators.observations import (
    filter_city_stations,
    daily_elements,
    daily_metrics,
    keyed_by_city,
)
from spokelake.operators.rides import (
    get_current_rows,
    daily_rides,
    with_valid_start_time,
)
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table, read_trips

_BAND_DEGREES = 5
_HEAVY_RAIN_TENTHS_MM = 100


def gold_daily_rides_weather(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish daily ride counts per city, left-joined to daily weather, as ``gold/daily_rides_weather``."""
    rides = with_valid_start_time(
        get_current_rows(read_trips(spark, data_dir), "started_at", "member_casual")
    )
    daily_counts = rides.groupBy("city", day_of("started_at").alias("day")).agg(
        count("*").alias("rides"), *rides_by_rider_type()
    )
    weather = daily_metrics(
        filter_city_stations(read_table(spark, data_dir, "weather_year")),
        "tmax_c",
        "tmin_c",
        "prcp_mm",
    )
    joined = daily_counts.join(keyed_by_city(weather), ["city", "day"], "left")
    return Lake.at(spark, lake_dir).publish("gold", "daily_rides_weather", joined)


def days_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return ``rides``, ``TMAX`` (0.1 C) and ``PRCP`` (0.1 mm) for each city and day that has all three."""
    observations = daily_elements(
        filter_city_stations(weather), "TMAX", "PRCP"
    ).dropna()
    return daily_rides(trips).join(keyed_by_city(observations), ["city", "day"])


def gold_rides_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily rides by city, five-degree band and rain class, with the ratio to the band's dry-day mean."""
    temp_band = (floor(col("TMAX") / (10 * _BAND_DEGREES)) * _BAND_DEGREES).cast("int")
    rain = (
        when(col("PRCP") <= 0, "dry")
        .when(col("PRCP") < _HEAVY_RAIN_TENTHS_MM, "light")
        .otherwise("heavy")
    )
    dry_avg = F.max(when(col("rain") == "dry", col("avg_rides"))).over(
        Window.partitionBy("city", "temp_from_c")
    )
    return (
        days_with_weather(
            read_trips(spark, data_dir), read_table(spark, data_dir, "weather_year")
        )
        .groupBy("city", temp_band.alias("temp_from_c"), rain.alias("rain"))
        .agg(count("*").alias("days"), avg("rides").alias("avg_rides"))
        .withColumn("vs_dry", col("avg_rides") / dry_avg)
    )


def _longest_run_of_ones(bitmask: Column) -> Column:
    return length(array_max(split(F.bin(bitmask), "0")))


def gold_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, precipitation and the longest reported dry spell by weather station and month."""
    elements = ("TMAX", "TMIN", "PRCP")
    tmax, tmin, prcp = map(col, elements)
    # Encode the month's dry days as a bitmask to avoid a window function.
    dry_day_mask = bit_or(
        when(prcp == 0, expr("shiftleft(1L, dayofmonth(day))")).otherwise(0)
    )
    return (
        daily_elements(read_table(spark, data_dir, "weather_year"), *elements)
        .groupBy("station_id", month_of("day").alias("month"))
        .agg(
            count("*").cast("int").alias("days_reported"),
            (avg(tmax) / 10).alias("avg_tmax_c"),
            (F.min(tmin) / 10).alias("min_tmin_c"),
            (F.sum(prcp) / 10).alias("prcp_mm"),
            count_if(prcp > 0).cast("int").alias("wet_days"),
            _longest_run_of_ones(dry_day_mask).alias("longest_dry_spell"),
        )
    )
