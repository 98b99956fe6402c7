"""Configuration for the two cities and their weather stations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, explode, lit, substring, when


@dataclass(frozen=True)
class City:
    """A city's raw table, its weather station, and the prefix and suffix around the month in its file names."""

    code: str
    table: str
    weather_station: str
    file_prefix: str
    file_suffix: str


NY = City("NY", "trips_ny", "USW00094728", "", "-bikeshare-tripdata.zip")
JC = City("JC", "trips_jc", "USW00014734", "JC-", "-bikeshare-tripdata.csv.gz")
CITIES = (NY, JC)
TRIP_TABLES = tuple(city.table for city in CITIES)

# Weather stations at Central Park, JFK airport and Newark airport.
CITY_WEATHER_STATIONS = ("USW00094728", "USW00094789", "USW00014734")


def by_city(value_fn: Callable[[City], Column | str]) -> Column:
    """Return the result of ``value_fn`` for each row's ``city``."""
    return coalesce(
        *(when(col("city") == city.code, value_fn(city)) for city in CITIES)
    )


def each_city() -> Column:
    """Explode each input row into one row per city."""
    return explode(lit([city.code for city in CITIES])).alias("city")


def file_month() -> Column:
    """Extract the six-character month after the city's prefix in ``source_file``, without validating it."""
    return by_city(lambda city: substring("source_file", len(city.file_prefix) + 1, 6))
