"""Bike station data derived from rides: dimension table, name history, ID resolution and dockless ride snapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from spokelake.functions.aggregates import most_frequent
from spokelake.functions.calendar import month_of
from spokelake.functions.values import position
from spokelake.operators.frames import with_pushdown_barrier
from spokelake.operators.graph import connected_groups
from spokelake.operators.nearby import links_within, nearest_within
from spokelake.operators.rides import departures
from spokelake.operators.stations import median_positions, sightings, station_profiles
from spokelake.session import materialize
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_trips


def silver_stations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish each station's most frequent name, median position and ride counts as ``silver/stations``."""
    stations = station_profiles(read_trips(spark, data_dir)).select(
        "station_id",
        "station_name",
        "name_variants",
        "position.lat",
        "position.lng",
        "departures",
        "arrivals",
    )
    return Lake.at(spark, lake_dir).publish("silver", "stations", stations)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station names, using each station's most frequent start name per month."""
    departure_names = departures(
        read_trips(spark, data_dir), "start_station_name"
    ).select(
        "station_id",
        month_of("started_at").alias("valid_from"),
        col("start_station_name").alias("station_name"),
    )
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    valid_to = lead("valid_from").over(station_window)
    return (
        departure_names.filter(col("station_name").isNotNull())
        .groupBy("station_id", "valid_from", "station_name")
        .count()
        .groupBy("station_id", "valid_from")
        .agg(most_frequent("station_name", "count"))
        .withColumn(
            "renamed",
            ~col("station_name").eqNullSafe(lag("station_name").over(station_window)),
        )
        .filter("renamed")
        .select(
            "station_id",
            row_number().over(station_window).alias("version"),
            "station_name",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def snap_dockless_ends(
    spark: SparkSession, data_dir: str, radius_m: float = 250
) -> DataFrame:
    """Assign each ride that ended outside a station to the nearest station within ``radius_m``, if there is one."""
    trips = read_trips(spark, data_dir)
    dockless = trips.filter(col("ride_id").isNotNull() & col("end_station_id").isNull())
    end_coords = dockless.select("city", "ride_id", "end_lat", "end_lng").distinct()
    points = with_pushdown_barrier(
        end_coords, position=position("end_lat", "end_lng")
    ).dropna(subset=["position"])
    return nearest_within(
        points, median_positions(sightings(trips, "start")), "station_id", radius_m
    )


def station_id_resolution(
    spark: SparkSession, data_dir: str, radius_m: float = 50
) -> DataFrame:
    """Map station ID variants to a canonical ID: the most frequent one for the same physical station.

    IDs are grouped by connected component, where an edge joins stations with the same name within ``radius_m``.
    """
    stations = materialize(
        station_profiles(read_trips(spark, data_dir)).withColumnRenamed(
            "station_id", "node"
        ),
        "stations",
    )
    edges = links_within(
        stations.dropna(subset=["station_name", "position"]), "station_name", radius_m
    )
    frequency_order = struct(-(col("departures") + col("arrivals")), "node")
    return connected_groups(stations, edges, leader=frequency_order).toDF(
        "station_id", "conformed_id", "group_size"
    )
