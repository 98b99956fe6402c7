"""Data quality checks on raw rides: rule violations, duplicate IDs, late-arriving rows and volume anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    floor,
    lag,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from spokelake.cities import CITIES, file_month
from spokelake.functions.calendar import month_number
from spokelake.functions.names import full_match
from spokelake.functions.values import fingerprint, position, parse_timestamp_ntz
from spokelake.operators.rides import daily_rides, flag_possible_duplicates
from spokelake.schemas import BIKE_TYPES, RIDE_FIELDS, RIDER_TYPES
from spokelake.sources.tables import read_trips

_BASELINE_WEEKS = 8


def trip_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rides that violate each rule, per source file. A row may violate multiple rules."""
    elapsed = col("elapsed")
    has_valid_categories = col("rideable_type").isin(*BIKE_TYPES) & col(
        "member_casual"
    ).isin(*RIDER_TYPES)
    rules = {
        "header_rows": col("ride_id") == "ride_id",
        "no_ride_id": col("ride_id").isNull(),
        "bad_time": elapsed.isNull(),
        "not_after_start": elapsed <= expr("INTERVAL 0 HOURS"),
        "over_a_day": elapsed > expr("INTERVAL 24 HOURS"),
        "no_station": col("start_station_id").isNull() | col("end_station_id").isNull(),
        "bad_position": position("start_lat", "start_lng").isNull()
        | position("end_lat", "end_lng").isNull(),
        "odd_category": ~has_valid_categories.eqNullSafe(True),
    }
    return (
        read_trips(spark, data_dir)
        .withColumn(
            "elapsed",
            parse_timestamp_ntz("ended_at") - parse_timestamp_ntz("started_at"),
        )
        .groupBy("city", "source_file")
        .agg(
            count("*").alias("num_rows"),
            *(count_if(violation).alias(name) for name, violation in rules.items()),
        )
    )


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs, distinguishing exact duplicates from corrections and ID collisions across cities."""
    trips = read_trips(spark, data_dir).filter(col("ride_id").isNotNull())
    city_count = sum(F.max((col("city") == city.code).cast("int")) for city in CITIES)
    return (
        flag_possible_duplicates(trips.withColumn("version", fingerprint(*RIDE_FIELDS)))
        .filter("may_repeat")
        .groupBy("ride_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("version").alias("versions"),
            count_distinct("city", "source_file", "load_ts").alias("loads"),
            city_count.alias("cities"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
        .filter(col("copies") > 1)
    )


def late_rides_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rides by the lag from ride month to file month; the lag is null if either is unparseable."""
    month_label = file_month()
    yyyymm = month_label.try_cast("int")
    month_index = when(
        full_match(month_label, r"\d{4}(0[1-9]|1[0-2])"),
        floor(yyyymm / 100) * 12 + yyyymm % 100 - 1,
    )
    counts = (
        read_trips(spark, data_dir)
        .groupBy(
            "city",
            "source_file",
            month_number(parse_timestamp_ntz("started_at")).alias("started_in"),
        )
        .count()
        .groupBy(
            "city",
            "source_file",
            (month_index - col("started_in")).cast("int").alias("months_late"),
        )
        .agg(F.sum("count").alias("num_rows"))
    )
    file_row_count = F.sum("num_rows").over(Window.partitionBy("city", "source_file"))
    return counts.withColumn("share", col("num_rows") / file_row_count)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's ride count with the median for the same weekday over the previous eight weeks.

    A day is 'low' below a third of that baseline and 'high' above twice the baseline. Days without rides count as 0.
    The windows run over daily totals, so their size is bounded by the number of days.
    """
    city_window = Window.partitionBy("city").orderBy("day")
    date_range = sequence(
        "day", coalesce(date_sub(lead("day").over(city_window), 1), "day")
    )
    gap_filled_counts = (
        daily_rides(read_trips(spark, data_dir))
        .select("city", "rides", date_range.alias("days"))
        .select("city", "rides", posexplode("days").alias("days_since", "day"))
        .select(
            "city",
            "day",
            when(col("days_since") == 0, col("rides")).otherwise(0).alias("rides"),
        )
    )
    weekly_lags = (
        lag("rides", 7 * weeks).over(city_window)
        for weeks in range(1, _BASELINE_WEEKS + 1)
    )
    rides = col("rides")
    baseline = _median(col("earlier"))
    verdict = (
        when(3 * rides < baseline, "low")
        .when(rides > 2 * baseline, "high")
        .otherwise("normal")
    )
    return (
        gap_filled_counts.withColumn(
            "earlier", sort_array(array_compact(array(*weekly_lags)))
        )
        .filter(size("earlier") == _BASELINE_WEEKS)
        .select(
            "city", "day", "rides", baseline.alias("baseline"), verdict.alias("verdict")
        )
    )


def _median(sorted_counts: Column) -> Column:
    return (
        sorted_counts[(_BASELINE_WEEKS - 1) // 2] + sorted_counts[_BASELINE_WEEKS // 2]
    ) / 2
