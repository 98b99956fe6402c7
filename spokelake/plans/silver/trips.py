"""The cleaned rides table and the quarantine table that holds every rejected raw row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    trim,
    when,
)
from pyspark.sql.types import StructType

from spokelake.functions.values import normalize_category, parse_timestamp_ntz
from spokelake.operators.frames import with_pushdown_barrier
from spokelake.operators.rides import (
    RIDE_KEY,
    flag_possible_duplicates,
    precedence_order,
    timed_rides,
    with_positions,
)
from spokelake.schemas import RIDE_FIELDS, SILVER_TRIPS
from spokelake.session import run_concurrently
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_trips


def _null_if_empty(column: Column) -> Column:
    return nullif(column, lit(""))


def clean_rides(trips: DataFrame) -> DataFrame:
    """Return each ride's current row if its timestamps are valid, casting types and normalizing case and whitespace."""
    rides = with_positions(timed_rides(trips, *RIDE_FIELDS[1:], "source_file"))
    station_columns = (
        f"{side}_station_{field}"
        for side in ("start", "end")
        for field in ("name", "id")
    )
    cleaned_columns = {
        **{
            name: _null_if_empty(normalize_category(name))
            for name in ("rideable_type", "member_casual")
        },
        **{name: _null_if_empty(trim(name)) for name in station_columns},
        **{
            f"{side}_{axis}": col(side)[axis]
            for side in ("start", "end")
            for axis in ("lat", "lng")
        },
    }
    return rides.withColumns(cleaned_columns).to(StructType.fromDDL(SILVER_TRIPS))


def silver_trips(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned, deduplicated rides for both cities as ``silver/trips``."""
    return Lake.at(spark, lake_dir).publish(
        "silver", "trips", clean_rides(read_trips(spark, data_dir))
    )


def _mark_current(trips: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for exactly one row per ride, even among exact duplicates.

    All rows must be retained, so a single window per ride would send every row of a skewed key to one task.
    Rows are therefore ranked within their input ``partition`` first, and only the top rows are ranked globally.
    """

    def is_top_ranked(salt: Column) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*RIDE_KEY, salt).orderBy(*precedence_order())
            )
            == 1
        )

    partition = col("partition")
    is_partition_top = col("is_best")
    ranked = trips.withColumn("is_best", is_top_ranked(partition))
    return ranked.withColumn(
        "is_current",
        is_partition_top & is_top_ranked(when(~is_partition_top, partition)),
    )


def quarantined_rows(trips: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``clean_rides``, each with the first ``reason`` that applies.

    A row with valid timestamps and a unique ID is never rejected, so only the remaining rows are ranked.
    """
    elapsed = col("elapsed")
    id_error = when(col("ride_id").isNull(), "no_ride_id")
    time_error = when(elapsed.isNull(), "bad_time").when(
        elapsed <= expr("INTERVAL 0 HOURS"), "not_after_start"
    )
    flagged = flag_possible_duplicates(
        trips.withColumn("partition", spark_partition_id())
    )
    with_elapsed = with_pushdown_barrier(
        flagged,
        elapsed=parse_timestamp_ntz("ended_at") - parse_timestamp_ntz("started_at"),
    )
    candidates = with_elapsed.filter(
        col("may_repeat") | coalesce(id_error, time_error).isNotNull()
    )
    reason = coalesce(id_error, when(~col("is_current"), "superseded"), time_error)
    return (
        _mark_current(candidates)
        .select(*trips.columns, reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def silver_trips_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish all rejected raw rows as ``silver/trips_quarantine``, provided the row counts reconcile."""
    trips = read_trips(spark, data_dir)
    with Lake.at(spark, lake_dir).publishing("silver", "trips_quarantine") as staging:
        quarantine = staging.write(quarantined_rows(trips))
        raw_count, valid_count, rejected_count = run_concurrently(
            spark, lambda df: df.count(), [trips, timed_rides(trips), quarantine]
        )
        if valid_count + rejected_count != raw_count:
            raise RuntimeError(
                f"{valid_count} clean rides and {rejected_count} quarantined rows do not add up to {raw_count} raw rows."
            )
    return quarantine.select(
        "city", "ride_id", "started_at", "ended_at", "source_file", "load_ts", "reason"
    )
