"""Row counts and raw categories. Values are not normalized, so header rows and shifted columns remain visible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, datediff, desc, explode, lit, when

from spokelake.cities import JC, NY, by_city, each_city, file_month
from spokelake.functions.calendar import day_of, timestamp_ntz_lit, month_labels
from spokelake.operators.frames import union_by_name
from spokelake.period import AS_OF, FIRST_MONTH, LAST_MONTH
from spokelake.sources.feeds import FEEDS
from spokelake.sources.tables import read_table, read_trips


def _count_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_trips(spark, data_dir)
        .groupBy("city", "source_file")
        .agg(count("*").alias("num_rows"))
    )


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rides per city and source file, to detect partial or duplicate monthly loads."""
    return _count_rows_by_file(spark, data_dir).orderBy("city", "source_file")


def bike_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rides per city and bike type, most frequent first."""
    counts = (
        read_trips(spark, data_dir)
        .groupBy("city", "rideable_type")
        .agg(count("*").alias("n"))
    )
    return counts.orderBy("city", desc("n"))


def raw_range_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return New York's minimum and maximum start time, compared as strings, per bike type and rider type."""
    return (
        read_table(spark, data_dir, NY.table)
        .groupBy("rideable_type", "member_casual")
        .agg(
            F.min("started_at").alias("min_start_raw"),
            F.max("started_at").alias("max_start_raw"),
        )
        .select("min_start_raw", "max_start_raw", "rideable_type", "member_casual")
        .withColumnsRenamed(
            {
                "rideable_type": "distinct_bike_types",
                "member_casual": "distinct_user_types",
            }
        )
    )


def monthly_trips_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot raw row counts by city for each file month. The total is null if either city has no rows that month."""
    jc_rows, ny_rows = (
        F.sum(when(col("city") == city.code, col("num_rows"))) for city in (JC, NY)
    )
    return (
        _count_rows_by_file(spark, data_dir)
        .groupBy(file_month().alias("yyyymm"))
        .agg(
            jc_rows.alias("jc"),
            ny_rows.alias("manhattan"),
            (jc_rows + ny_rows).alias("total"),
        )
        .orderBy("yyyymm")
    )


def missing_months(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """List the months with no source file in each city's raw table, along with the expected file name."""
    expected = (
        spark.range(1)
        .select(each_city())
        .withColumn("yyyymm", explode(month_labels(first_month, last_month)))
    )
    loaded = _count_rows_by_file(spark, data_dir).select(
        "city", file_month().alias("yyyymm")
    )
    file_name = by_city(
        lambda city: concat(lit(city.file_prefix), "yyyymm", lit(city.file_suffix))
    )
    return expected.join(loaded, ["city", "yyyymm"], "anti").withColumn(
        "expected_file", file_name
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows (``filas``) of each bronze table (``tabla``)."""
    return union_by_name(
        read_table(spark, data_dir, feed.table).select(
            lit(feed.table).alias("tabla"), count("*").alias("filas")
        )
        for feed in FEEDS
    )


def table_counts_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each bronze table and add a grand total row named 'Total'."""
    counts = (
        table_counts(spark, data_dir).rollup("tabla").agg(F.sum("filas").alias("filas"))
    )
    return counts.fillna({"tabla": "Total"})


def bronze_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each bronze table's latest load timestamp at ``as_of`` and its age in days."""
    last_load = F.max(when(col("load_ts") <= timestamp_ntz_lit(as_of), col("load_ts")))
    return union_by_name(
        read_table(spark, data_dir, feed.table).select(
            lit(feed.table).alias("table_name"),
            last_load.alias("last_load_ts"),
            datediff(day_of(timestamp_ntz_lit(as_of)), day_of(last_load)).alias(
                "days_since"
            ),
        )
        for feed in FEEDS
    )
