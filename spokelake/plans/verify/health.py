"""Point-in-time health checks: table row counts, loads in the preceding week and missing months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_min,
    array_size,
    col,
    collect_set,
    explode,
    lit,
    reverse,
    size,
    split,
    when,
    year,
    zeroifnull,
)

from spokelake.cities import TRIP_TABLES, by_city, file_month
from spokelake.functions.calendar import month_labels, utc_now
from spokelake.operators.frames import create_local_df
from spokelake.period import AS_OF, FIRST_MONTH
from spokelake.sources.bronze import LOAD_FAILED
from spokelake.sources.feeds import FEEDS, WEATHER_YEAR, resolve_history_table
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table, read_trips

_WEEK = timedelta(days=7)
_COUNT_COLUMNS = ("table_rows", "loads", "errors", "failed_loads")


def _compute_health_metrics(
    spark: SparkSession, data_dir: str, check_times: list[datetime]
) -> DataFrame:
    """Compute health metrics for each table at each of the sorted ``check_times``.

    Each table is read once and pre-aggregated by month and by the first check time that includes each row.
    """
    check_times_array = split(
        lit(",".join(ts.isoformat() for ts in check_times)), ","
    ).cast("array<timestamp_ntz>")
    months = month_labels(FIRST_MONTH, f"{check_times[-1]:%Y%m}")
    trip_counts = (
        read_trips(spark, data_dir).groupBy("city", "source_file", "load_ts").count()
    )
    month = when(array_contains(months, file_month()), file_month()).alias("month")
    weather_counts = (
        read_table(spark, data_dir, WEATHER_YEAR.table).groupBy("load_ts").count()
    )
    row_counts = (
        trip_counts.select(
            by_city(lambda city: city.table).alias("table_name"),
            "load_ts",
            "count",
            month,
        )
        .unionByName(
            weather_counts.withColumn("table_name", lit(WEATHER_YEAR.table)),
            allowMissingColumns=True,
        )
        .withColumn(
            "seen_by",
            size(F.filter(check_times_array, lambda as_of: as_of >= col("load_ts"))),
        )
        .groupBy("table_name", "month", "seen_by")
        .agg(F.sum("count").alias("table_rows"))
        .withColumn(
            "as_of", explode(F.slice(reverse(check_times_array), 1, col("seen_by")))
        )
    )
    checks_in_week = F.filter(
        check_times_array,
        lambda as_of: (as_of - col("last_load_time")).between(timedelta(0), _WEEK),
    )
    loads = (
        read_table(spark, data_dir, "load_history")
        .filter(resolve_history_table().isNotNull())
        .select(
            resolve_history_table().alias("table_name"),
            explode(checks_in_week).alias("as_of"),
            lit(1).alias("loads"),
            col("error_count").alias("errors"),
            (col("status") == LOAD_FAILED).cast("int").alias("failed_loads"),
        )
    )
    spine = create_local_df(
        spark, "table_name string", ([feed.table] for feed in FEEDS)
    ).withColumn("as_of", explode(check_times_array))
    expected_months = F.filter(
        months,
        lambda label: label.cast("int") <= year("as_of") * 100 + F.month("as_of"),
    )
    missing_months = when(
        col("table_name").isin(*TRIP_TABLES), array_except(expected_months, "present")
    )
    return (
        spine.unionByName(row_counts, allowMissingColumns=True)
        .unionByName(loads, allowMissingColumns=True)
        .groupBy("as_of", "table_name")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            collect_set("month").alias("present"),
        )
        .withColumns(
            {
                "months_missing": array_size(missing_months),
                "first_missing": array_min(missing_months),
            }
        )
        .drop("present")
    )


def record_health(
    lake: Lake, data_dir: str, as_of: Sequence[datetime] = ()
) -> DataFrame:
    """Compute bronze table health at each ``as_of`` time (default: now) and upsert it into ``reports/bronze_health``.

    Each check only includes data loaded by that time, so later loads never change its result. Existing results for
    other times are preserved. Only the new results are returned.
    """
    check_times = sorted(set(as_of or [utc_now()]))
    results = _compute_health_metrics(lake.spark, data_dir, check_times)
    check_times_df = create_local_df(
        lake.spark, "as_of timestamp_ntz", zip(check_times)
    )
    retained = lake.published("reports", "bronze_health", results.schema.toDDL()).join(
        check_times_df, "as_of", "anti"
    )
    return lake.publish("reports", "bronze_health", results.unionByName(retained)).join(
        check_times_df, "as_of", "semi"
    )


def bronze_health_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_check: datetime = datetime(2024, 1, 8),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Record each bronze table's row count, recent loads and missing months for every week since ``first_check``."""
    if as_of < first_check:
        raise ValueError("The first check must not lie after as_of.")
    check_times = [
        first_check + week * _WEEK for week in range((as_of - first_check) // _WEEK + 1)
    ]
    return record_health(Lake.at(spark, lake_dir), data_dir, check_times)
