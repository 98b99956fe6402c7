"""Station traffic metrics: daily bike balance and monthly growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from spokelake.functions.calendar import month_number, month_of
from spokelake.operators.rides import ROUTE, departures, timed_rides
from spokelake.operators.running import daily_peaks
from spokelake.session import materialize
from spokelake.sources.tables import read_trips


def gold_station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily departures and arrivals, and the bikes needed at midnight to avoid running out."""
    stacked_events = expr(
        "stack(2, start_station_id, started_at, true, end_station_id, ended_at, false)"
    )
    events = (
        timed_rides(read_trips(spark, data_dir), *ROUTE)
        .select(stacked_events.alias("station_id", "at", "is_up"))
        .filter(col("station_id").isNotNull())
    )
    return daily_peaks(events, "station_id").select(
        "station_id",
        "day",
        col("ups").alias("departures"),
        col("downs").alias("arrivals"),
        (col("downs") - col("ups")).alias("net_inflow"),
        greatest("peak", lit(0)).alias("bikes_needed"),
    )


def gold_station_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly departures and rank, with prior-month and prior-year comparisons."""
    monthly_rides = materialize(
        departures(
            read_trips(spark, data_dir).filter(col("ride_id").isNotNull()), "ride_id"
        )
        .groupBy("station_id", month_of("started_at").alias("month"))
        .agg(count_distinct("ride_id").alias("rides")),
        "monthly-rides",
    )
    # Compute ranks from a histogram of ride counts to avoid sorting all of a month's stations in a single task.
    rank_window = (
        Window.partitionBy("month")
        .orderBy(desc("rides"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(rank_window)) + 1).cast("int")
    ranks = (
        monthly_rides.groupBy("month", "rides")
        .count()
        .select("month", "rides", rank.alias("month_rank"))
    )

    def sum_rides_between(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("station_id")
            .orderBy("month_no")
            .rangeBetween(start_offset, end_offset)
        )
        return zeroifnull(F.sum("rides").over(window))

    month_offsets = {
        "prev_month_rides": (-1, -1),
        "prev_year_rides": (-12, -12),
        "rides_12m": (-11, 0),
    }
    return (
        monthly_rides.withColumn("month_no", month_number("month"))
        .withColumns(
            {
                name: sum_rides_between(*offsets)
                for name, offsets in month_offsets.items()
            }
        )
        .join(ranks, ["month", "rides"])
        .select(
            "station_id",
            "month",
            "rides",
            "prev_month_rides",
            "prev_year_rides",
            try_divide(col("rides") - col("prev_year_rides"), "prev_year_rides").alias(
                "yoy_growth"
            ),
            "rides_12m",
            "month_rank",
        )
    )
