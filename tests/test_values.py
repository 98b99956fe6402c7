"""Tests for parsing raw text into typed values, file name matching and month ranges."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import struct

from spokelake.functions import values
from spokelake.functions.calendar import month_labels
from spokelake.operators.frames import create_local_df
from spokelake.sources.feeds import target_table
from tests.support.odd_rows import BAD_DATES, BAD_COORDINATES, BAD_TIMES, BAD_VALUES


def evaluate(spark, column, *rows):
    df = create_local_df(
        spark,
        "a string, b string",
        (row if isinstance(row, tuple) else (row, None) for row in rows),
    )
    return [value for (value,) in df.select(column).collect()]


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    valid_timestamps = [
        "1900-01-01 00:00:00",
        "2099-12-31 23:59:59.999999",
        "2024-02-29 08:00:00.5",
        "2024-03-10 02:30:00",
    ]
    assert evaluate(spark, values.parse_timestamp_ntz("a"), *valid_timestamps) == [
        datetime.fromisoformat(text) for text in valid_timestamps
    ]
    assert set(evaluate(spark, values.parse_timestamp_ntz("a"), *BAD_TIMES)) == {None}


def test_durations_ignore_daylight_saving_and_keep_microseconds(spark):
    timestamp_pairs = [
        (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 0, 0, 1)),
        (datetime(1900, 1, 1), datetime(2099, 1, 1)),
    ]
    durations_df = create_local_df(
        spark, "a timestamp_ntz, b timestamp_ntz", timestamp_pairs
    ).select(values.seconds_between("a", "b"))
    assert [seconds for (seconds,) in durations_df.collect()] == [
        Decimal("10800.000001"),
        72_684 * 86_400,
    ]


def test_position_accepts_only_valid_decimal_coordinates(spark):
    position = values.position("a", "b")
    assert evaluate(spark, position, ("-90", "180.0"), ("0", "-0.5")) == [
        (-90, 180),
        (0, -0.5),
    ]
    malformed = [
        *((text, "1") for text in BAD_COORDINATES),
        *(("1", text) for text in BAD_COORDINATES),
        ("0.0", "-0"),
    ]
    assert set(evaluate(spark, position, *malformed)) == {None}


def test_parses_weather_dates_and_measurements(spark):
    assert evaluate(spark, values.parse_compact_date("a"), "19000101", "20240229") == [
        date(1900, 1, 1),
        date(2024, 2, 29),
    ]
    assert set(evaluate(spark, values.parse_compact_date("a"), *BAD_DATES)) == {None}
    assert evaluate(
        spark, values.parse_measurement("a"), "-0", "007", "-999999999"
    ) == [0, 7, -999_999_999]
    assert set(evaluate(spark, values.parse_measurement("a"), *BAD_VALUES)) == {None}


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    assert len(set(evaluate(spark, values.fingerprint("a", "b"), *rows, *rows))) == len(
        rows
    )


@pytest.mark.parametrize(
    ("first", "last", "months"),
    [
        ("202312", "202402", ["202312", "202401", "202402"]),
        ("202401", "202401", ["202401"]),
        ("202402", "202401", []),
    ],
)
def test_month_ranges(spark, first, last, months):
    assert evaluate(spark, month_labels(first, last), None) == [months]


def test_feeds_match_on_stage_and_full_file_name(spark):
    expected_table_by_file = {
        ("trips", "a/202401-bikeshare-tripdata.zip"): "trips_ny",
        ("trips", "202999-bikeshare-tripdata.zip"): "trips_ny",
        ("trips", "202312-bikeshare-tripdata.zip"): None,
        ("trips", "202401-bikeshare-tripdata.csv.zip"): None,
        ("trips", "JC-202401-bikeshare-tripdata.zip"): None,
        ("trips", "JC-202401-bikeshare-tripdata.csv.gz"): None,
        ("landing", "old_JC-202401-bikeshare-tripdata.csv.gz"): "trips_jc",
        ("weather_year", "2026.csv.gz"): "weather_year",
        ("weather_year", "2026.csv.gz/2027.csv.gz"): None,
    }
    files_df = create_local_df(
        spark, "stage string, path string", expected_table_by_file
    )
    assert (
        dict(files_df.select(struct("stage", "path"), target_table()).collect())
        == expected_table_by_file
    )
