"""Parse raw strings into typed values. Malformed input returns null and never raises an error.

Spark's casts accept far more than the feeds' formats (padding, time zones, exponents, "NaN"), so the format
is validated with a regex first and the cast only has to reject invalid dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    nullif,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from spokelake.functions.names import full_match

_TIME = r"(?:19|20)\d\d-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_DATE = r"(?:19|20)\d{6}"
_DECIMAL = r"-?\d++(?:\.\d++)?"
_INTEGER = r"-?\d{1,9}"

# The weather archive's sentinel value for a missing measurement.
MISSING_MEASUREMENT = -9999


def parse_timestamp_ntz(col_name: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (years 1900 to 2099) as a ``timestamp_ntz``."""
    return when(full_match(col_name, _TIME), col(col_name).try_cast("timestamp_ntz"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two wall-clock timestamps, regardless of session time zone and DST."""
    return (col(end_col) - col(start_col)).cast("decimal(18, 6)")


def position(lat_col: str, lng_col: str) -> Column:
    """Parse a ``lat``/``lng`` struct; null unless both are plain decimals, in range, and not both zero."""
    lat = col(lat_col).try_cast("double")
    lng = col(lng_col).try_cast("double")
    is_decimal = full_match(lat_col, _DECIMAL) & full_match(lng_col, _DECIMAL)
    is_valid_position = (
        (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))
    )
    return when(
        is_decimal & is_valid_position, struct(lat.alias("lat"), lng.alias("lng"))
    )


def parse_compact_date(col_name: str) -> Column:
    """Parse ``yyyyMMdd`` (years 1900 to 2099) as a date."""
    iso_date = concat_ws(
        "-",
        substring(col_name, 1, 4),
        substring(col_name, 5, 2),
        substring(col_name, 7, 2),
    )
    return when(full_match(col_name, _DATE), iso_date.try_cast("date"))


def parse_measurement(col_name: str) -> Column:
    """Parse a weather value as an integer in the archive's unit, mapping the missing-value sentinel to null."""
    return when(
        full_match(col_name, _INTEGER),
        nullif(col(col_name).try_cast("int"), lit(MISSING_MEASUREMENT)),
    )


def normalize_category(col_name: str) -> Column:
    """Trim and lowercase a bike type or rider type."""
    return lower(trim(col_name))


def fingerprint(*col_names: str) -> Column:
    """Return a 128-bit hash of the columns, so that rows can be compared without shuffling all their values."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = [*col_names, *map(isnull, col_names)]
    return struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )
