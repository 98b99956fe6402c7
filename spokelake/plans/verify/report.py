"""Post-refresh checks, published as a single report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from spokelake.cities import CITY_WEATHER_STATIONS, by_city
from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.period import AS_OF
from spokelake.plans.verify.history import recent_loads
from spokelake.sources.feeds import FEEDS, WEATHER_YEAR, resolve_history_table
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table, read_trips


def _build_check(name: str, item_col: str | None = None) -> Column:
    value = col(item_col) if item_col else lit(None).cast("string")
    return struct(lit(name).alias("check_name"), value.alias("item"))


def _aggregate_checks(
    df: DataFrame, table_name: Column, count: Column, *checks: Column
) -> DataFrame:
    """Explode each row into one row per non-null check, with ``count`` as its contribution to that check's total."""
    return df.select(
        table_name.alias("table_name"),
        inline(array_compact(array(*checks))),
        count.alias("n"),
    )


def verify_bronze_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish row counts per table, file, bike type and weather element, along with the last week's load errors.

    Each table is read once. The report overwrites the previous one in the lake's ``reports`` folder.
    """
    tables = create_local_df(spark, "name string", ([feed.table] for feed in FEEDS))
    trip_counts = (
        read_trips(spark, data_dir)
        .groupBy("city", "source_file", "rideable_type")
        .count()
    )
    trip_checks = (
        _build_check("rows"),
        _build_check("rows_per_file", "source_file"),
        _build_check("bike_type", "rideable_type"),
    )
    is_city_station = col("station_id").isin(*CITY_WEATHER_STATIONS).alias("in_city")
    weather_counts = (
        read_table(spark, data_dir, WEATHER_YEAR.table)
        .groupBy(is_city_station, "element")
        .count()
    )
    weather_checks = _build_check("rows"), when(
        col("in_city"), _build_check("element", "element")
    )
    history = recent_loads(read_table(spark, data_dir, "load_history"), as_of)
    partial_counts = [
        _aggregate_checks(tables, col("name"), lit(0), _build_check("rows")),
        _aggregate_checks(
            trip_counts, by_city(lambda city: city.table), col("count"), *trip_checks
        ),
        _aggregate_checks(
            weather_counts, lit(WEATHER_YEAR.table), col("count"), *weather_checks
        ),
        _aggregate_checks(
            history,
            resolve_history_table(),
            zeroifnull("error_count"),
            _build_check("load_errors", "status"),
        ),
    ]
    report = (
        union_by_name(partial_counts)
        .groupBy("check_name", "table_name", "item")
        .agg(F.sum("n").alias("n"))
    )
    return Lake.at(spark, lake_dir).publish("reports", "verify_bronze", report)
