"""Streaming metrics per station. All are built from sums, minima and maxima, so late rides simply update them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from spokelake.cities import TRIP_TABLES
from spokelake.functions.calendar import month_of, slot_start
from spokelake.functions.values import parse_timestamp_ntz
from spokelake.operators.rides import departures
from spokelake.sources.batches import KeyedTable
from spokelake.sources.tables import get_stream_folder, stream_trips
from spokelake.streaming.runner import run_stream, upsert_stream_to_table

SESSION_GAP_MINUTES = 30


def stream_hourly_departures(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain total and electric-bike departure counts per station and hour."""
    counts = departures(stream_trips(spark, data_dir), "rideable_type").select(
        "station_id",
        slot_start("started_at", 60).alias("hour_start"),
        lit(1).cast("bigint").alias("departures"),
        col("rideable_type")
        .eqNullSafe("electric_bike")
        .cast("bigint")
        .alias("electric"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("departures", "electric"))
        return df.groupBy("station_id", "hour_start").agg(*totals)

    folder = get_stream_folder(
        spark, data_dir, lake_dir, "hourly_departures", *TRIP_TABLES
    )
    return upsert_stream_to_table(counts, folder, sum_counts)


def stream_station_status(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track each station's departures, arrivals, latest event and number of active days.

    Spark's state store holds one small row per station and month, with the active days encoded as a bitmask.
    Each micro-batch updates and writes to the sink only the rows for which it has events.
    """
    folder = get_stream_folder(
        spark, data_dir, lake_dir, "station_status", *TRIP_TABLES
    )
    key_cols = ["station_id", "month"]
    event_time = col("at")
    is_arrival = col("is_arrival")
    event_structs = (
        struct(
            col(station_col).alias("station_id"),
            parse_timestamp_ntz(timestamp_col).alias("at"),
            lit(arrival_flag).alias("is_arrival"),
        )
        for station_col, timestamp_col, arrival_flag in (
            ("start_station_id", "started_at", False),
            ("end_station_id", "ended_at", True),
        )
    )
    state = (
        stream_trips(spark, data_dir)
        .select(inline(array(*event_structs)))
        .dropna()
        .withColumn("month", month_of(event_time))
        .groupBy(*key_cols)
        .agg(
            count_if(~is_arrival).alias("departures"),
            count_if(is_arrival).alias("arrivals"),
            F.max(event_time).alias("last_at"),
            F.max(when(is_arrival, event_time)).alias("last_arrival_at"),
            bit_or(expr("shiftleft(1L, dayofmonth(at))")).alias("days"),
        )
    )

    def get_latest_state(df: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*df.drop(*key_cols).columns), col("departures") + col("arrivals")
        )
        return (
            df.groupBy(*key_cols)
            .agg(latest.alias("latest"))
            .select(*key_cols, "latest.*")
        )

    sink = KeyedTable(spark, f"{folder}/sink", state.schema.toDDL(), get_latest_state)
    run_stream(
        state,
        folder,
        lambda batch_df, batch_id: sink.upsert(batch_id, batch_df),
        output_mode="update",
    )
    return (
        sink.read()
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            (F.sum("arrivals") - F.sum("departures")).alias("net_inflow"),
            F.max("last_at").alias("last_event_at"),
            when(F.max("last_arrival_at") == F.max("last_at"), "arrival")
            .otherwise("departure")
            .alias("last_event"),
            F.sum(bit_count("days")).cast("int").alias("active_days"),
        )
    )


def _aggregate_sessions(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy("station_id", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("departures").alias("departures"),
    )


def stream_station_busy_spells(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's departures, ending a session after more than 30 minutes of inactivity.

    Departures in the same 30-minute slot always share a session, so the stream stores only each slot's first
    and last timestamp and its count, and slots are then merged into sessions. A late ride updates one slot, even
    if it bridges two sessions, and the busiest station has at most 48 slots per day.
    """
    departure_events = departures(stream_trips(spark, data_dir)).select(
        "station_id",
        slot_start("started_at", SESSION_GAP_MINUTES).alias("slot"),
        col("started_at").alias("first_at"),
        col("started_at").alias("last_at"),
        lit(1).cast("bigint").alias("departures"),
    )
    folder = get_stream_folder(spark, data_dir, lake_dir, "busy_spells", *TRIP_TABLES)
    slots = upsert_stream_to_table(
        departure_events, folder, lambda df: _aggregate_sessions(df, "slot")
    )
    station_window = Window.partitionBy("station_id").orderBy("slot")
    is_new_session = col("first_at") - lag("last_at").over(station_window) > expr(
        f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    flagged_slots = slots.withColumn("after_quiet", is_new_session)
    return _aggregate_sessions(
        flagged_slots.withColumn("spell", count_if("after_quiet").over(station_window)),
        "spell",
    ).drop("spell")
