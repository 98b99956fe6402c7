"""Single-pass approximate distinct counts, quantiles and frequent routes. Only sketches are shuffled, not ride rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from spokelake.operators.rides import ROUTE, with_valid_times
from spokelake.sources.tables import read_trips

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Per-partition route sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct rides and routes per file, per city and overall, to detect duplicate loads."""
    start, end = map(col, ROUTE)
    hashes = {
        "rides": when(col("ride_id").isNotNull(), xxhash64("ride_id")),
        "routes": when(start.isNotNull() & end.isNotNull(), xxhash64(start, end)),
    }
    sketches = (
        hll_sketch_agg(value, _REGISTER_BITS).alias(name)
        for name, value in hashes.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in hashes
    )
    file_sketches = (
        read_trips(spark, data_dir)
        .groupBy("city", "source_file")
        .agg(count("*").alias("rows"), *sketches)
    )
    return file_sketches.rollup("city", "source_file").agg(
        F.sum("rows").alias("num_rows"), *estimates
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ride duration per start station from the raw trips."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    trips = read_trips(spark, data_dir).select(
        col("start_station_id").alias("station_id"), "started_at", "ended_at"
    )
    estimates = percentile_approx(
        col("duration_s").cast("double"), list(quantiles.values()), _RANK_ACCURACY
    )
    return (
        with_valid_times(trips.dropna())
        .groupBy("station_id")
        .agg(
            count("*").alias("rides"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find every route with at least ``min_share`` of all station-to-station rides, and estimate its ride count.

    The frequent-items sketch never undercounts, and overcounts by at most 0.35 * ``min_share`` of all rides.
    No frequent route is therefore missed, and no route below half of ``min_share`` is reported.
    """
    max_items_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        read_trips(spark, data_dir)
        .dropna(subset=ROUTE)
        .select(
            to_json(array(*ROUTE)).alias("route"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rides"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rides").alias("total_rides"),
        )
    )
    station_ids = from_json("item", "array<string>")
    return (
        sketches.select(
            "total_rides", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") / col("total_rides") >= min_share)
        .select(station_ids[0], station_ids[1], "count", "total_rides")
        .toDF(*ROUTE, "approx_rides", "total_rides")
    )
