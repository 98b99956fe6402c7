"""End-to-end pipeline: from the source archives through landing, bronze and silver to daily rides with weather."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spokelake.cities import CITIES
from spokelake.functions.calendar import day_of, timestamp_ntz_lit, utc_now
from spokelake.operators.frames import union_by_name
from spokelake.operators.observations import (
    METRIC_COLUMNS,
    filter_city_stations,
    daily_metrics,
    keyed_by_city,
)
from spokelake.period import FIRST_MONTH
from spokelake.plans.ingest.landing import land
from spokelake.plans.ingest.refresh import describe_error, refresh
from spokelake.plans.silver.trips import clean_rides
from spokelake.sources.feeds import FEEDS, TRIPS_JC, WEATHER_YEAR
from spokelake.sources.lake import Lake, RunLogEntry
from spokelake.sources.tables import read_table

RUN_TIMES = (datetime(2025, 6, 15, 3), datetime(2026, 4, 12, 3))


@contextmanager
def _log_step(lake: Lake, step: str, details: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        lake.log_steps(RunLogEntry(step, "ERROR", describe_error(error)))
        raise
    lake.log_steps(RunLogEntry(step, "OK", details))


def refresh_all_layers(
    lake: Lake, uploads: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Refresh all layers with the files uploaded by ``run_time`` (default: now) and return ``gold/daily_rides``.

    Jersey City is loaded from this lake's own landing zone. Only new and changed files are loaded, stamped with
    ``run_time``. Silver is rebuilt from bronze and gold from silver, so a replaced file propagates through all layers.
    """
    load_ts = run_time
    run_time = run_time or utc_now()
    uploads, details = (
        uploads.filter(col("modified_at") <= timestamp_ntz_lit(run_time)),
        f"run of {run_time:%F %T}",
    )
    with _log_step(lake, "LAND_TRIPS_JC", details):
        land(lake, uploads, FIRST_MONTH, f"{run_time:%Y%m}")
    refresh(
        lake,
        {feed.stage: uploads for feed in FEEDS} | {TRIPS_JC.stage: lake.uploads()},
        run_time,
        load_ts=load_ts,
    )
    with _log_step(lake, "SILVER_TRIPS", details):
        trips = union_by_name(
            lake.read(city.table).withColumn("city", lit(city.code)) for city in CITIES
        )
        rides = lake.publish("silver", "trips", clean_rides(trips))
    with _log_step(lake, "SILVER_WEATHER_DAILY", details):
        weather = lake.publish(
            "silver",
            "weather_daily",
            daily_metrics(lake.read(WEATHER_YEAR.table), *METRIC_COLUMNS),
        )
    with _log_step(lake, "GOLD_DAILY_RIDES", details):
        daily_rides = rides.groupBy("city", day_of("started_at").alias("day")).agg(
            count("*").alias("rides")
        )
        city_weather = keyed_by_city(
            filter_city_stations(weather).select(
                "station_id", "day", "tmax_c", "prcp_mm"
            )
        )
        return lake.publish(
            "gold",
            "daily_rides",
            daily_rides.join(city_weather, ["city", "day"], "left"),
        )


def refresh_lake_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Refresh all layers at each of ``run_times`` and return a snapshot of daily rides with weather after each run."""
    lake = Lake.at(spark, lake_dir)
    uploads = read_table(spark, data_dir, "stage_files")
    return union_by_name(
        refresh_all_layers(lake, uploads, run_time).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, run_time in enumerate(run_times, start=1)
    )
