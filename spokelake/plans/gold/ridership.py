"""Gold ridership tables: hourly usage, duration, distance, top routes and peak concurrency per city."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    grouping_id,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from spokelake.cities import each_city
from spokelake.functions.aggregates import rides_by_rider_type
from spokelake.functions.calendar import month_label, month_of
from spokelake.functions.geo import haversine_distance_m
from spokelake.functions.values import normalize_category
from spokelake.operators.quantiles import duration_bucket, large_group_quantiles
from spokelake.operators.rides import (
    ROUTE,
    get_current_rows,
    located_rides,
    timed_rides,
    with_valid_start_time,
)
from spokelake.operators.running import daily_peaks
from spokelake.schemas import RIDER_TYPES
from spokelake.sources.tables import read_trips

_LAST_KM_BAND = 10


def gold_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member and casual ride counts and shares per city for every hour of the week (Monday is 1)."""
    rides = with_valid_start_time(
        get_current_rows(read_trips(spark, data_dir), "started_at", "member_casual")
    )
    weekday = (F.weekday("started_at") + 1).alias("weekday")
    hour = F.hour("started_at").alias("hour")
    counts = rides.groupBy("city", weekday, hour).agg(*rides_by_rider_type())
    time_spine = (
        spark.range(1)
        .select(each_city())
        .withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
    shares = {
        f"{rider}_share": try_divide(
            f"{rider}_rides", F.sum(f"{rider}_rides").over(Window.partitionBy("city"))
        )
        for rider in RIDER_TYPES
    }
    return (
        time_spine.join(counts, time_spine.columns, "left")
        .fillna(0)
        .withColumns(shares)
    )


def gold_ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ride count, mean duration and active stations by city, month, bike type and rider type.

    ``level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1). Rides are pre-aggregated per station before
    expanding into the sixteen grouping sets, and the station stays in the grouping key to avoid skew at any level.
    """
    dimensions = ["city", "yyyymm", "rideable_type", "member_casual"]
    rides = timed_rides(
        read_trips(spark, data_dir),
        "rideable_type",
        "start_station_id",
        "member_casual",
    ).withColumns(
        {
            "yyyymm": month_label("started_at"),
            "rideable_type": normalize_category("rideable_type"),
            "member_casual": normalize_category("member_casual"),
        }
    )
    pre_aggregated = rides.groupBy(*dimensions, "start_station_id").agg(
        count("*").alias("rides"),
        F.sum(col("duration_s").cast("double")).alias("seconds"),
    )
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    station_cube = pre_aggregated.groupingSets(
        [["start_station_id", *subset] for subset in subsets],
        "start_station_id",
        *dimensions,
    ).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rides").alias("rides"),
        F.sum("seconds").alias("seconds"),
    )
    return station_cube.groupBy("level", *dimensions).agg(
        F.sum("rides").alias("rides"),
        (F.sum("seconds") / F.sum("rides")).alias("avg_seconds"),
        count("start_station_id").alias("stations"),
    )


def gold_top_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` routes by ride count per city and month, with their share of all station-to-station rides."""
    group_cols = ["city", "month"]
    routes = (
        with_valid_start_time(
            read_trips(spark, data_dir).dropna(subset=["ride_id", *ROUTE])
        )
        .groupBy("city", month_of("started_at").alias("month"), *ROUTE)
        .agg(count_distinct("ride_id").alias("rides"))
    )
    # Spark also applies the rank filter before the shuffle, so no single task receives all of a month's routes.
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("rides"), *ROUTE)
    )
    return (
        routes.withColumn("rank", rank)
        .filter(col("rank") <= top_n)
        .join(
            routes.groupBy(*group_cols).agg(F.sum("rides").alias("total")), group_cols
        )
        .withColumns(
            {"yyyymm": month_label("month"), "share": col("rides") / col("total")}
        )
        .select("city", "yyyymm", "rank", *ROUTE, "rides", "share")
    )


def gold_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum ride duration per city, month and rider type."""
    durations = timed_rides(read_trips(spark, data_dir), "member_casual").select(
        "city",
        month_label("started_at").alias("yyyymm"),
        normalize_category("member_casual").alias("member_casual"),
        col("duration_s").cast("double").alias("value"),
        lit(1).alias("copies"),
    )
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99, "max_s": 1.0}
    result = large_group_quantiles(
        durations, ["city", "yyyymm", "member_casual"], quantiles, duration_bucket
    )
    return result.withColumnRenamed("n", "rides")


def gold_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate straight-line distance and speed per city, bike type and 1 km distance band; band 10 is open-ended."""
    km = col("km")
    hours = col("duration_s").cast("double") / 3600
    band = least(floor(km), lit(_LAST_KM_BAND)).cast("int")
    return (
        located_rides(read_trips(spark, data_dir), "rideable_type")
        .withColumn("km", haversine_distance_m(col("start"), col("end")) / 1000)
        .groupBy(
            "city",
            normalize_category("rideable_type").alias("rideable_type"),
            band.alias("km_band"),
        )
        .agg(
            count("*").alias("rides"),
            F.sum(km).alias("total_km"),
            (F.sum(km) / F.sum(hours)).alias("speed_kmh"),
        )
    )


def gold_peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent rides per city and day, and when it was first reached."""
    events = expr("stack(2, started_at, true, ended_at, false)").alias("at", "is_up")
    peaks = daily_peaks(
        timed_rides(read_trips(spark, data_dir)).select("city", events), "city"
    )
    preceding_window = (
        Window.partitionBy("city")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_at_midnight = zeroifnull(
        F.sum(col("ups") - col("downs")).over(preceding_window)
    )
    midnight = col("day").cast("timestamp_ntz")
    is_midnight_peak = (col("first_at") > midnight) & (col("peak") <= 0)
    return peaks.select(
        "city",
        "day",
        col("ups").alias("rides_started"),
        (active_at_midnight + when(is_midnight_peak, 0).otherwise(col("peak"))).alias(
            "peak_rides"
        ),
        when(is_midnight_peak, midnight).otherwise(col("peak_at")).alias("peak_at"),
    ).filter(col("rides_started") > 0)
