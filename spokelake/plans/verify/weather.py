"""Profiling of the raw weather tables for the city stations. Dates are compared as strings and never validated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, substring

from spokelake.cities import CITY_WEATHER_STATIONS
from spokelake.operators.frames import union_by_name
from spokelake.period import WEATHER_YEARS
from spokelake.sources.tables import read_table


def _read_weather_for_stations(
    spark: SparkSession, data_dir: str, stations: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "weather_year").filter(
        col("station_id").isin(*stations)
    )


def weather_elements(
    spark: SparkSession, data_dir: str, stations: Sequence[str] = CITY_WEATHER_STATIONS
) -> DataFrame:
    """Count the stations' observations per element, most frequent first."""
    counts = (
        _read_weather_for_stations(spark, data_dir, stations)
        .groupBy("element")
        .agg(count("*").alias("num_obs"))
    )
    return counts.orderBy(desc("num_obs"))


def weather_station_range(
    spark: SparkSession, data_dir: str, stations: Sequence[str] = CITY_WEATHER_STATIONS
) -> DataFrame:
    """Return each station's first and last date, and its years of coverage based on distinct dates."""
    dates = (
        _read_weather_for_stations(spark, data_dir, stations)
        .select("station_id", "observation_date")
        .distinct()
    )
    return dates.groupBy("station_id").agg(
        F.min("observation_date").alias("min_date"),
        F.max("observation_date").alias("max_date"),
        F.round(count("observation_date") / 365, 1).alias("num_years"),
    )


def weather_obs_by_station_year(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = CITY_WEATHER_STATIONS,
    years: Sequence[int] = WEATHER_YEARS,
) -> DataFrame:
    """Count observations per station and year in the by-station and by-year tables, and union the results."""
    year, year_labels = substring("observation_date", 1, 4), [
        str(year) for year in years
    ]
    by_station = read_table(spark, data_dir, "weather_station").filter(
        year.isin(year_labels)
    )
    by_year = _read_weather_for_stations(spark, data_dir, stations).filter(
        year.between(min(year_labels), max(year_labels))
    )
    counts = union_by_name(
        df.groupBy("station_id", year.alias("yyyy")).agg(count("*").alias("num_obs"))
        for df in (by_station, by_year)
    )
    return counts.orderBy(asc_nulls_last("station_id"), "yyyy")
