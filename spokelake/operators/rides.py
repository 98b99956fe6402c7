"""Deduplicate and parse raw trip rows into rides: one row per ride, with typed timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from spokelake.functions.calendar import day_of
from spokelake.functions.values import position, seconds_between, parse_timestamp_ntz
from spokelake.operators.frames import with_pushdown_barrier
from spokelake.operators.skew import join_totals
from spokelake.schemas import RIDE_FIELDS

RIDE_KEY = ["ride_id", "city"]
ROUTE = ["start_station_id", "end_station_id"]
POSITIONS = ["start_lat", "start_lng", "end_lat", "end_lng"]
# A ride's current row sorts highest on these columns: the latest load, with the row's content as tie-breaker.
PRECEDENCE = ("load_ts", *RIDE_FIELDS[1:], "source_file")
_BYTES_PER_DUPLICATE_FLAG = 48


def precedence_order(columns: Sequence[str] = PRECEDENCE) -> list[Column]:
    """Return a sort order whose first row matches the ride's current row on ``columns``.

    Tie-breakers that follow the last of these columns in ``PRECEDENCE`` cannot affect the result, so they are
    omitted to avoid reading and shuffling them.
    """
    sort_cols = PRECEDENCE[: max(map(PRECEDENCE.index, columns)) + 1]
    return [desc_nulls_last(name) for name in sort_cols]


def get_current_rows(trips: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trips, returning ``city``, ``ride_id`` and ``columns`` from each ride's current row.

    Spark applies the rank filter both before and after the shuffle, so even a heavily duplicated id
    shuffles only one row per input partition.
    """
    ride_window = Window.partitionBy(*RIDE_KEY).orderBy(*precedence_order(columns))
    return (
        trips.filter(col("ride_id").isNotNull())
        .withColumn("rank", row_number().over(ride_window))
        .filter(col("rank") == 1)
        .select("city", "ride_id", *columns)
    )


def flag_possible_duplicates(trips: DataFrame) -> DataFrame:
    """Add ``may_repeat``: true if another row has the same ``ride_id``, otherwise null barring hash collisions.

    Only id hashes are counted and joined. The flag lets expensive duplicate handling skip most rows. Null is
    treated as an id here, so rows without one are distributed across tasks like those of any other hot key.
    """
    hashed = trips.withColumns(
        {"id_hash": xxhash64("ride_id"), "place": monotonically_increasing_id()}
    )
    duplicate_counts = (
        trips.groupBy(xxhash64("ride_id").alias("id_hash"))
        .count()
        .filter(col("count") > 1)
    )
    joined = join_totals(
        hashed,
        duplicate_counts,
        "id_hash",
        "count",
        "place",
        _BYTES_PER_DUPLICATE_FLAG,
        how="left",
    )
    return joined.select(*trips.columns, (col("count") > 1).alias("may_repeat"))


def with_valid_times(df: DataFrame) -> DataFrame:
    """Parse both timestamps, keep rows that end after they start, and add ``duration_s`` as an exact decimal."""
    parsed = with_pushdown_barrier(
        df,
        started_at=parse_timestamp_ntz("started_at"),
        ended_at=parse_timestamp_ntz("ended_at"),
    )
    valid = parsed.filter(col("ended_at") > col("started_at"))
    return valid.withColumn("duration_s", seconds_between("started_at", "ended_at"))


def with_valid_start_time(df: DataFrame) -> DataFrame:
    """Parse ``started_at`` and drop rows where it is missing or malformed."""
    return with_pushdown_barrier(
        df, started_at=parse_timestamp_ntz("started_at")
    ).filter(col("started_at").isNotNull())


def with_positions(df: DataFrame) -> DataFrame:
    """Add the ``start`` and ``end`` positions, each null if its coordinates are invalid."""
    return with_pushdown_barrier(
        df, start=position("start_lat", "start_lng"), end=position("end_lat", "end_lng")
    )


def timed_rides(trips: DataFrame, *columns: str) -> DataFrame:
    """Return the rides whose current row has valid timestamps, without falling back to older rows."""
    return with_valid_times(
        get_current_rows(trips, *dict.fromkeys(("started_at", "ended_at", *columns)))
    )


def located_rides(trips: DataFrame, *columns: str) -> DataFrame:
    """Return the rides with valid timestamps and valid ``start`` and ``end`` positions."""
    rides = with_positions(timed_rides(trips, *POSITIONS, *columns))
    return rides.filter(col("start").isNotNull() & col("end").isNotNull())


def departures(trips: DataFrame, *columns: str) -> DataFrame:
    """Return ``station_id``, parsed ``started_at`` and ``columns`` for every raw row with a start station and time."""
    station_trips = trips.filter(col("start_station_id").isNotNull())
    return with_valid_start_time(
        station_trips.select(
            col("start_station_id").alias("station_id"), "started_at", *columns
        )
    )


def daily_rides(trips: DataFrame) -> DataFrame:
    """Count distinct ``rides`` per ``city`` and start ``day``. Days without rides are omitted."""
    valid = with_valid_start_time(
        trips.filter(col("ride_id").isNotNull()).select("city", "ride_id", "started_at")
    )
    return valid.groupBy("city", day_of("started_at").alias("day")).agg(
        count_distinct("ride_id").alias("rides")
    )
