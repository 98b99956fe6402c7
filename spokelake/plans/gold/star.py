"""Star schema for BI tools: a ride fact table with date, station and rider dimensions.

Station and rider surrogate keys are hashes of the natural keys. The fact table is therefore built without
dimension lookups, which avoids skewed joins on busy stations, and the keys are stable across runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    dayofmonth,
    explode,
    inline,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
    xxhash64,
    year,
)

from spokelake.functions.aggregates import most_frequent
from spokelake.functions.calendar import day_of, is_weekend, month_of
from spokelake.functions.values import normalize_category
from spokelake.operators.frames import union_by_name
from spokelake.operators.rides import ROUTE, timed_rides
from spokelake.session import materialize, run_concurrently
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_trips

UNKNOWN_MEMBER = 0
# Maps each foreign key in the fact table to the dimension key it references.
_FOREIGN_KEYS = {
    "date_key": "date_key",
    "start_station_key": "station_key",
    "end_station_key": "station_key",
    "rider_key": "rider_key",
}


class StarSchema(NamedTuple):
    fact_rides: DataFrame
    dim_date: DataFrame
    dim_station: DataFrame
    dim_rider: DataFrame


def _member_key(col_name: str) -> Column:
    return when(col(col_name).isNull(), UNKNOWN_MEMBER).otherwise(xxhash64(col_name))


def _date_key(date_col: str) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def build_star_schema(trips: DataFrame) -> StarSchema:
    """Build the star schema from cleaned rides. A null station or rider type maps to the unknown member."""
    rides = timed_rides(trips, "start_station_name", *ROUTE, "member_casual").drop(
        "ended_at"
    )
    rides = materialize(
        rides.withColumn("member_casual", normalize_category("member_casual")), "rides"
    )
    fact_rides = rides.select(
        "city",
        "ride_id",
        _date_key("started_at").alias("date_key"),
        _member_key("start_station_id").alias("start_station_key"),
        _member_key("end_station_id").alias("end_station_key"),
        _member_key("member_casual").alias("rider_key"),
        "started_at",
        "duration_s",
    )
    date_range = sequence(day_of(F.min("started_at")), day_of(F.max("started_at")))
    dim_date = rides.select(explode(date_range).alias("day")).select(
        _date_key("day").alias("date_key"),
        "day",
        month_of("day").alias("month"),
        year("day").alias("year"),
        (weekday("day") + 1).alias("weekday"),
        is_weekend("day").alias("is_weekend"),
    )
    is_start_station = (col("side") == 0) & col("station_id").isNotNull()
    dim_station = (
        rides.select(
            posexplode(array(*ROUTE)).alias("side", "station_id"), "start_station_name"
        )
        .groupBy(
            "station_id",
            when(is_start_station, col("start_station_name")).alias("station_name"),
        )
        .count()
        .groupBy("station_id")
        .agg(most_frequent("station_name", "count"))
        .select(
            _member_key("station_id").alias("station_key"), "station_id", "station_name"
        )
    )
    dim_rider = (
        rides.select("member_casual")
        .distinct()
        .select(_member_key("member_casual").alias("rider_key"), "*")
    )
    return StarSchema(fact_rides, dim_date, dim_station, dim_rider)


def find_key_violations(model: StarSchema) -> DataFrame:
    """Return duplicate dimension keys and orphaned foreign keys in the fact table."""

    def unpivot_keys(
        df: DataFrame, key_mapping: dict[str, str], members: int
    ) -> DataFrame:
        key_structs = (
            struct(
                lit(dimension).alias("dimension"), col(name).cast("bigint").alias("key")
            )
            for name, dimension in key_mapping.items()
        )
        return df.select(inline(array(*key_structs)), lit(members).alias("members"))

    fact, *dimensions = model
    dimension_keys = (
        unpivot_keys(df, {df.columns[0]: df.columns[0]}, members=1) for df in dimensions
    )
    grouped = union_by_name(
        [unpivot_keys(fact, _FOREIGN_KEYS, members=0), *dimension_keys]
    ).groupBy("dimension", "key")
    return grouped.agg(F.sum("members").alias("members")).filter(col("members") != 1)


def monthly_station_rides(model: StarSchema) -> DataFrame:
    """Aggregate ride count and duration by city, month, weekend flag, start station and rider type."""
    # The date dimension is bounded, so it is safe to broadcast. The others grow and are joined after aggregation.
    group_cols = ["city", "month", "is_weekend"]
    totals = (
        model.fact_rides.join(broadcast(model.dim_date), "date_key")
        .groupBy(
            *group_cols, col("start_station_key").alias("station_key"), "rider_key"
        )
        .agg(
            count("*").alias("rides"),
            F.sum("duration_s").cast("double").alias("total_seconds"),
        )
    )
    return (
        totals.join(
            model.dim_station.withColumnRenamed("station_id", "start_station_id"),
            "station_key",
        )
        .join(model.dim_rider, "rider_key")
        .select(
            *group_cols,
            "start_station_id",
            "member_casual",
            "station_name",
            "rides",
            "total_seconds",
        )
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the star schema as ``gold/star`` and return monthly station rides from the published tables.

    The four tables are replaced together, and only after all are written and their keys are validated.
    """
    tables = build_star_schema(read_trips(spark, data_dir))._asdict()
    with Lake.at(spark, lake_dir).publishing("gold", "star") as staging:
        model = StarSchema(
            *run_concurrently(
                spark, lambda name: staging.write(tables[name], name), tables
            )
        )
        if violation := find_key_violations(model).first():
            raise RuntimeError(
                f"{violation['dimension']} {violation['key']} is held {violation['members']} times instead of once."
            )
    return monthly_station_rides(model)
