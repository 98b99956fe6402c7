"""Parse and deduplicate raw weather rows into observations: one typed value per station, day and element."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from spokelake.cities import CITIES
from spokelake.functions.values import parse_compact_date, parse_measurement
from spokelake.operators.frames import with_pushdown_barrier

# Maps each metric column to its element code and the divisor that converts source units to metric units.
METRIC_COLUMNS = {
    "tmax_c": ("TMAX", 10),
    "tmin_c": ("TMIN", 10),
    "prcp_mm": ("PRCP", 10),
    "snow_mm": ("SNOW", 1),
    "snow_depth_mm": ("SNWD", 1),
    "wind_ms": ("AWND", 10),
}
# Deduplication order: per station, day and element, keep the report that sorts highest on these columns.
_PRECEDENCE = ("load_ts", "value")


def filter_valid_reports(
    weather: DataFrame, *columns: str, elements: Collection[str] | None = None
) -> DataFrame:
    """Return ``station_id``, ``element``, parsed ``day`` and ``value``, and ``columns`` for valid, unflagged rows."""
    element_filter = (
        col("element").isNotNull()
        if elements is None
        else col("element").isin(*elements)
    )
    reports = weather.filter(
        col("station_id").isNotNull() & element_filter & col("q_flag").isNull()
    )
    parsed = with_pushdown_barrier(
        reports,
        day=parse_compact_date("observation_date"),
        value=parse_measurement("data_value"),
    )
    return parsed.dropna(subset=["day", "value"]).select(
        "station_id", "element", "day", "value", *columns
    )


def latest_observations(
    weather: DataFrame, elements: Collection[str] | None = None
) -> DataFrame:
    """Return the most recently loaded report per station, day and element, breaking ties by the largest value.

    A later flagged or malformed row does not supersede an earlier valid one. ``is_trace`` is true if
    any of the top-ranked reports was marked as a trace amount.
    """
    report = struct(*_PRECEDENCE, col("m_flag").eqNullSafe("T").alias("is_trace"))
    return (
        filter_valid_reports(weather, "load_ts", "m_flag", elements=elements)
        .groupBy("day", "station_id", "element")
        .agg(F.max(report).alias("winner"))
        .select("station_id", "day", "element", "winner.*")
    )


def daily_elements(weather: DataFrame, *elements: str) -> DataFrame:
    """Pivot ``elements`` into columns in source units, with one row per station and day that has any of them."""
    report = struct(*_PRECEDENCE)
    element_cols = (
        F.max(when(col("element") == element, report))["value"].alias(element)
        for element in elements
    )
    return (
        filter_valid_reports(weather, "load_ts", elements=elements)
        .groupBy("day", "station_id")
        .agg(*element_cols)
    )


def daily_metrics(weather: DataFrame, *columns: str) -> DataFrame:
    """Return the requested ``METRIC_COLUMNS``, with one row per station and day that has any of them."""
    conversions = {column: METRIC_COLUMNS[column] for column in columns}
    daily_weather = daily_elements(
        weather, *(element for element, _ in conversions.values())
    )
    metric_cols = (
        (col(element) / divisor).alias(column)
        for column, (element, divisor) in conversions.items()
    )
    return daily_weather.select("station_id", "day", *metric_cols)


def filter_city_stations(weather: DataFrame) -> DataFrame:
    """Keep only the raw rows from each city's reference weather station."""
    return weather.filter(
        col("station_id").isin(*(city.weather_station for city in CITIES))
    )


def keyed_by_city(daily_weather: DataFrame) -> DataFrame:
    """Replace ``station_id`` with ``city``. The result is bounded by two stations times two centuries of days."""
    city_code = coalesce(
        *(when(col("station_id") == city.weather_station, city.code) for city in CITIES)
    )
    return daily_weather.select(
        city_code.alias("city"), *daily_weather.drop("station_id").columns
    )
