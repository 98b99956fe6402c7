"""Derive bike station names and positions from trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from spokelake.functions.aggregates import most_frequent
from spokelake.functions.values import position
from spokelake.operators.frames import with_pushdown_barrier
from spokelake.operators.quantiles import degree_bucket, many_group_quantiles
from spokelake.session import materialize

_AXES = ("lat", "lng")


def sightings(trips: DataFrame, *sides: str) -> DataFrame:
    """Count and materialize the station references on the given ``sides`` ('start' or 'end') of the raw trips.

    Each row has a ``station_id``, a ``station_name``, a ``point`` (null if invalid), the number of ``mentions``,
    and how many of those are ``departures``. Identical raw strings are aggregated before they are parsed.
    """
    columns = ("station_id", "station_name", *_AXES)
    station_structs = (
        struct(
            *(col(f"{side}_{name}").alias(name) for name in columns),
            lit(side == "start").alias("is_start"),
        )
        for side in sides
    )
    counts = (
        trips.select(inline(array(*station_structs)))
        .filter(col("station_id").isNotNull())
        .groupBy(*columns)
        .agg(count("*").alias("mentions"), count_if("is_start").alias("departures"))
    )
    return materialize(
        with_pushdown_barrier(counts, point=position(*_AXES)).drop(*_AXES), "sightings"
    )


def median_positions(station_mentions: DataFrame) -> DataFrame:
    """Compute each station's ``position`` as its median reported latitude and longitude, taken independently."""
    coordinates = station_mentions.filter(col("point").isNotNull()).select(
        "station_id",
        posexplode(array(*(f"point.{axis}" for axis in _AXES))).alias("axis", "value"),
        col("mentions").alias("copies"),
    )
    medians = many_group_quantiles(
        coordinates, ["station_id", "axis"], {"median": 0.5}, degree_bucket
    )
    axis_cols = (
        F.max(when(col("axis") == index, col("median"))).alias(axis)
        for index, axis in enumerate(_AXES)
    )
    return medians.groupBy("station_id").agg(struct(*axis_cols).alias("position"))


def station_profiles(trips: DataFrame) -> DataFrame:
    """Return one row per station id that appears as the start or end station of any raw row.

    The columns are ``station_id``, ``station_name``, ``name_variants``, ``departures``, ``arrivals`` and ``position``.
    """
    station_mentions = sightings(trips, "start", "end")
    return (
        station_mentions.groupBy("station_id", "station_name")
        .agg(
            F.sum("mentions").alias("mentions"), F.sum("departures").alias("departures")
        )
        .groupBy("station_id")
        .agg(
            most_frequent("station_name", "mentions"),
            count("station_name").alias("name_variants"),
            F.sum("departures").alias("departures"),
            F.sum(col("mentions") - col("departures")).alias("arrivals"),
        )
        .join(median_positions(station_mentions), "station_id", "left")
    )
