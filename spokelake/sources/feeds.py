"""Feed definitions: the format of staged files and the bronze tables they load into."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, when

from spokelake.functions.names import base_name, full_match
from spokelake.schemas import HEADER_NAMES, RIDE_FIELDS, WEATHER_FIELDS

Compression = Literal["zip", "gzip"]


@dataclass(frozen=True)
class CsvFormat:
    """Format of a compressed CSV file. Fields are mapped by position; header lines are skipped without parsing."""

    packing: Compression
    skip_lines: int
    fields: tuple[str, ...]
    null_markers: tuple[str, ...] = ("NULL", "\\N", "")
    max_length: int = 256

    @property
    def header(self) -> tuple[str, ...]:
        """The publisher's column names. Their case may vary in the source files."""
        return tuple(HEADER_NAMES.get(field, field) for field in self.fields)


@dataclass(frozen=True)
class Feed:
    """Routes files in ``stage`` whose names fully match ``pattern`` to ``table``."""

    table: str
    stage: str
    pattern: str
    format: CsvFormat

    @property
    def history_name(self) -> str:
        """The qualified table name used in the load history."""
        return f"BRONZE.{self.table.upper()}"

    def accepts(self) -> Column:
        """Return a predicate on the ``stage`` and ``path`` columns that matches this feed's files."""
        return (col("stage") == self.stage) & full_match(
            base_name("path"), self.pattern
        )


TRIPS_NY = Feed(
    "trips_ny",
    "trips",
    r"202[4-9][0-9]{2}-bikeshare-tripdata\.zip",
    CsvFormat("zip", 3, RIDE_FIELDS),
)
TRIPS_JC = Feed(
    "trips_jc",
    "landing",
    r".*JC-202[4-9][0-9]{2}-bikeshare-tripdata\.csv\.gz",
    CsvFormat("gzip", 1, RIDE_FIELDS),
)
WEATHER_YEAR = Feed(
    "weather_year",
    "weather_year",
    r".*202[4-6]\.csv\.gz",
    CsvFormat("gzip", 1, WEATHER_FIELDS),
)
FEEDS = (TRIPS_NY, TRIPS_JC, WEATHER_YEAR)

# The per-station layout of the weather archive. It is loaded on demand, not by the weekly refresh.
WEATHER_STATION = Feed(
    "weather_station",
    "weather_station",
    r".*\.csv\.gz",
    CsvFormat("gzip", 1, WEATHER_FIELDS),
)

FEED_BY_TABLE = {feed.table: feed for feed in (*FEEDS, WEATHER_STATION)}


def target_table() -> Column:
    """Return the bronze table that the weekly refresh loads a staged file into, or null if no feed matches."""
    return coalesce(*(when(feed.accepts(), feed.table) for feed in FEEDS))


def resolve_history_table() -> Column:
    """Map a load history row's ``table_name`` to its bronze table, ignoring case. Other tables map to null."""
    table_name = lower("table_name")
    return coalesce(
        *(when(table_name == feed.history_name.lower(), feed.table) for feed in FEEDS)
    )
