"""Streaming upsert that keeps the latest raw version of every weather observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from spokelake.sources.tables import get_stream_folder, stream_table
from spokelake.streaming.runner import upsert_stream_to_table

_OBSERVATION_KEY = ["station_id", "observation_date", "element"]


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    version = struct("load_ts", "data_value", "q_flag")
    return (
        rows.groupBy(*_OBSERVATION_KEY)
        .agg(F.max(version).alias("latest"), F.sum("deliveries").alias("deliveries"))
        .select(
            *_OBSERVATION_KEY,
            "latest.data_value",
            "latest.q_flag",
            "latest.load_ts",
            "deliveries",
        )
    )


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently loaded raw row per station, date and element, and count the deliveries of each key."""
    observations = (
        stream_table(spark, data_dir, "weather_year")
        .dropna(subset=_OBSERVATION_KEY)
        .select(
            *_OBSERVATION_KEY,
            "data_value",
            "q_flag",
            "load_ts",
            lit(1).cast("bigint").alias("deliveries"),
        )
    )
    folder = get_stream_folder(
        spark, data_dir, lake_dir, "latest_weather", "weather_year"
    )
    return upsert_stream_to_table(observations, folder, _get_latest_versions)
