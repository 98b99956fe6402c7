"""Jobs that load the uploads in ``stage_files`` into the bronze tables.

Each job is incremental: a rerun on the same ``lake_dir`` processes only new and changed files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokelake.operators.frames import union_by_name
from spokelake.plans.ingest.loader import LoadSummary, load
from spokelake.session import run_concurrently
from spokelake.sources.bronze import BronzeTable
from spokelake.sources.feeds import (
    FEEDS,
    TRIPS_JC,
    TRIPS_NY,
    WEATHER_STATION,
    WEATHER_YEAR,
    Feed,
)
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table


def load_feeds(
    lake: Lake, uploads: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> dict[str, LoadSummary]:
    """Load the feeds concurrently and return their load summaries, keyed by table name."""
    summaries = run_concurrently(
        lake.spark, lambda feed: load(lake.bronze(feed), uploads), feeds
    )
    return {feed.table: summary for feed, summary in zip(feeds, summaries)}


def union_table_reports(
    lake: Lake, report_fn: Callable[[BronzeTable], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each of the three bronze tables and union the results with a ``table_name`` column."""
    return union_by_name(
        report_fn(lake.bronze(feed)).select(lit(feed.table).alias("table_name"), "*")
        for feed in FEEDS
    )


def _load_into_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, *feeds: Feed
) -> Lake:
    lake = Lake.at(spark, lake_dir)
    load_feeds(lake, read_table(spark, data_dir, "stage_files"), feeds)
    return lake


def load_trips_ny(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load every CSV entry of the monthly New York archives and return the raw table without ``load_ts``."""
    return (
        _load_into_lake(spark, data_dir, lake_dir, TRIPS_NY)
        .read(TRIPS_NY.table)
        .drop("load_ts")
    )


def load_trips_jc(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the landed Jersey City files and return the raw table without ``load_ts``."""
    return (
        _load_into_lake(spark, data_dir, lake_dir, TRIPS_JC)
        .read(TRIPS_JC.table)
        .drop("load_ts")
    )


def load_weather_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the yearly weather files for all stations and return the raw table without ``load_ts``."""
    return (
        _load_into_lake(spark, data_dir, lake_dir, WEATHER_YEAR)
        .read(WEATHER_YEAR.table)
        .drop("load_ts")
    )


def load_weather_station(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the per-station weather files and return the raw table without ``load_ts``."""
    return (
        _load_into_lake(spark, data_dir, lake_dir, WEATHER_STATION)
        .read(WEATHER_STATION.table)
        .drop("load_ts")
    )


def load_file_outcomes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the three feeds and return each file's status and record counts from the load history."""
    columns = [
        "file_name",
        "status",
        "row_count",
        "row_parsed",
        "error_count",
        "first_error_message",
    ]
    return union_table_reports(
        _load_into_lake(spark, data_dir, lake_dir, *FEEDS),
        lambda table: table.files().select(*columns),
    )


def load_rejected_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the three feeds and return the source location and rejection reason of each quarantined record."""
    columns = ["file_name", "member", "line_no", "reason", "field_no"]
    return union_table_reports(
        _load_into_lake(spark, data_dir, lake_dir, *FEEDS),
        lambda table: table.quarantine().select(*columns),
    )
