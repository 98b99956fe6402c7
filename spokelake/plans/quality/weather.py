"""Data quality checks for raw weather: coverage gaps and reconciliation of the archive's two layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    least,
    lit,
    struct,
    when,
    year,
)

from spokelake.functions.values import parse_compact_date
from spokelake.operators.frames import (
    prefilter_by_hash,
    union_by_name,
    with_pushdown_barrier,
)
from spokelake.operators.observations import filter_valid_reports
from spokelake.period import WEATHER_YEARS
from spokelake.session import materialize_with_metrics
from spokelake.sources.tables import read_table


def weather_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    elements: Sequence[str] = ("TMAX", "TMIN", "PRCP"),
) -> DataFrame:
    """Find the missing date ranges between valid observations for each station and element."""
    valid_reports = filter_valid_reports(
        read_table(spark, data_dir, "weather_year"), elements=elements
    )
    # Deduplicate first, so each series has one row per day no matter how often a station was loaded.
    days = valid_reports.select("station_id", "element", "day").distinct()
    previous_day = lag("day").over(
        Window.partitionBy("station_id", "element").orderBy("day")
    )
    return days.select(
        "station_id",
        "element",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def weather_layout_diff(
    spark: SparkSession, data_dir: str, years: Sequence[int] = WEATHER_YEARS
) -> DataFrame:
    """Compare the latest raw values in the by-year and by-station tables, for stations present in both.

    The by-station table covers few stations, so by-year rows for other stations are filtered out during the scan.
    """
    by_station = read_table(spark, data_dir, "weather_station")
    stations, metrics = materialize_with_metrics(
        by_station.select("station_id").distinct(), "stations", count=count("*")
    )
    by_year = prefilter_by_hash(
        read_table(spark, data_dir, "weather_year"),
        stations,
        ["station_id"],
        metrics["count"],
    )
    combined = union_by_name(
        df.withColumn("by_year", lit(df is by_year)) for df in (by_year, by_station)
    )
    combined = combined.filter(
        col("station_id").isNotNull() & col("element").isNotNull()
    )
    parsed = with_pushdown_barrier(
        combined, day=parse_compact_date("observation_date")
    ).filter(year("day").isin(*years))
    report = struct("load_ts", "data_value")
    is_by_year = col("by_year")
    latest_by_key = parsed.groupBy("day", "station_id", "element").agg(
        F.max(when(is_by_year, report)).alias("yearly"),
        F.max(when(~is_by_year, report)).alias("stationwise"),
    )
    by_year, by_station = col("yearly"), col("stationwise")
    in_both = by_year.isNotNull() & by_station.isNotNull()
    values_match = by_year["data_value"].eqNullSafe(by_station["data_value"])
    counts = latest_by_key.groupBy("station_id", year("day").alias("year")).agg(
        count_if(by_station.isNull()).alias("only_by_year"),
        count_if(by_year.isNull()).alias("only_by_station"),
        count_if(in_both & values_match).alias("equal_values"),
        count_if(in_both & ~values_match).alias("different_values"),
    )
    station_window = Window.partitionBy("station_id")
    shared_keys = col("equal_values") + col("different_values")
    keys_per_layout = (
        F.sum(shared_keys + col(name)).over(station_window)
        for name in ("only_by_year", "only_by_station")
    )
    return (
        counts.withColumn("in_both", least(*keys_per_layout) > 0)
        .filter("in_both")
        .drop("in_both")
    )
