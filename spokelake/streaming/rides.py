"""Streaming jobs that deduplicate rides or enrich them with daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    lit,
    regexp_substr,
    replace,
    zeroifnull,
)

from spokelake.cities import TRIP_TABLES
from spokelake.functions.calendar import day_of
from spokelake.functions.values import parse_timestamp_ntz
from spokelake.operators.frames import join_null_safe
from spokelake.operators.observations import (
    filter_city_stations,
    daily_metrics,
    keyed_by_city,
)
from spokelake.schemas import RIDE_FIELDS
from spokelake.session import materialize
from spokelake.sources.batches import BatchTable
from spokelake.sources.tables import read_table, get_stream_folder, stream_trips
from spokelake.streaming.runner import run_stream, append_stream_to_files

# Matches months from 1900 to 2099. All other start times share one partition, giving at most 2,401 partitions.
_MONTH_PATTERN = r"\A(?:19|20)\d\d-(?:0[1-9]|1[0-2])"


def stream_dedup_rides(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate ride records, no matter how late the duplicates arrive.

    Duplicates share a start month, and the sink is partitioned by that month, so each micro-batch reads
    only the sink partitions for the months it contains.
    """
    folder = get_stream_folder(
        spark, data_dir, lake_dir, "distinct_rides", *TRIP_TABLES
    )
    month = zeroifnull(
        replace(regexp_substr("started_at", lit(_MONTH_PATTERN)), lit("-")).cast("int")
    ).alias("month")
    records = (
        stream_trips(spark, data_dir)
        .dropna(subset=["ride_id"])
        .select("city", *RIDE_FIELDS, month)
    )
    sink = BatchTable(spark, f"{folder}/sink", records.schema.toDDL())

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        new_records = batch_df.distinct()
        if previous_batch_ids := [
            stored_id for stored_id in sink.batches() if stored_id < batch_id
        ]:
            (months,) = batch_df.agg(
                concat_ws(",", collect_set(col("month").cast("string")))
            ).first()
            new_records = join_null_safe(
                new_records,
                sink.read(previous_batch_ids, f"month={{{months}}}"),
                batch_df.columns,
                "anti",
            )
        sink.write(batch_id, new_records, partition_by=["month"])

    run_stream(records, folder, append_new_records)
    return sink.read().select("city", *RIDE_FIELDS)


def stream_rides_with_weather(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming trip row with its city's maximum temperature and precipitation on its start date."""
    folder = get_stream_folder(
        spark, data_dir, lake_dir, "rides_with_weather", *TRIP_TABLES, "weather_year"
    )
    daily_weather = daily_metrics(
        filter_city_stations(read_table(spark, data_dir, "weather_year")),
        "tmax_c",
        "prcp_mm",
    )
    # One row per city and calendar day, materialized once and reused by all micro-batches.
    city_weather = broadcast(materialize(keyed_by_city(daily_weather), "city-weather"))
    enriched = (
        stream_trips(spark, data_dir)
        .withColumn("day", day_of(parse_timestamp_ntz("started_at")))
        .join(city_weather, ["city", "day"], "left")
        .select("city", "ride_id", "started_at", "tmax_c", "prcp_mm")
    )
    return append_stream_to_files(enriched, folder)
