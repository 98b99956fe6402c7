"""Recent load activity: file load history, run log, task runs and the weather load's trigger condition."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from spokelake.cities import JC, NY
from spokelake.functions.calendar import timestamp_ntz_lit
from spokelake.period import AS_OF
from spokelake.sources.feeds import resolve_history_table
from spokelake.sources.tables import read_table, read_trips

_WEEK = timedelta(days=7)


def recent_loads(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the load history for the bronze tables, starting seven days before ``as_of``."""
    return history.filter(
        (col("last_load_time") >= timestamp_ntz_lit(as_of - _WEEK))
        & resolve_history_table().isNotNull()
    )


def copy_history_last_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last seven days of file loads into the bronze tables with their errors, newest first."""
    return recent_loads(read_table(spark, data_dir, "load_history"), as_of).orderBy(
        desc("last_load_time")
    )


def run_log_latest(spark: SparkSession, data_dir: str, entries: int = 20) -> DataFrame:
    """Return the latest run log entries. Null timestamps sort first so that they are not overlooked."""
    tiebreakers = map(asc_nulls_last, ("task_name", "outcome", "details"))
    return (
        read_table(spark, data_dir, "load_log")
        .orderBy(desc_nulls_first("run_ts"), *tiebreakers)
        .limit(entries)
    )


def task_history_latest(
    spark: SparkSession, data_dir: str, entries: int = 20
) -> DataFrame:
    """Return the latest scheduled runs of the load tasks, identified by 'tsk' in their name."""
    runs = read_table(spark, data_dir, "task_runs").filter(col("name").rlike("(?i)tsk"))
    return runs.orderBy(desc("scheduled_time"), "run_id", "name", "attempt").limit(
        entries
    )


def task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each deployment's tasks with the state of their latest attempt, their last success and their next run."""
    state = col("state")
    scheduled_time = col("scheduled_time")
    has_started = state != "SCHEDULED"
    return (
        read_table(spark, data_dir, "task_runs")
        .groupBy("database_name", "name")
        .agg(
            max_by(
                state, when(has_started, struct(scheduled_time, "run_id", "attempt"))
            ).alias("last_state"),
            F.max(when(has_started, scheduled_time)).alias("last_run_at"),
            F.max(when(state == "SUCCEEDED", scheduled_time)).alias("last_success_at"),
            F.min(when(~has_started, scheduled_time)).alias("next_run_at"),
        )
    )


def gate_has_new_rows(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = datetime(2024, 1, 7, 4),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """For each weekly check, count trip rows loaded since the previous one and flag whether to run the weather load."""
    week_interval = lit(_WEEK.days) * expr("INTERVAL '1 00:00:00' DAY TO SECOND")
    seconds_after_first = (col("load_ts") - timestamp_ntz_lit(first_check)).cast(
        "decimal(20, 6)"
    )
    check_index = greatest(
        ceil(seconds_after_first / int(_WEEK.total_seconds())), lit(0)
    ).cast("bigint")
    new_row_counts = (
        read_trips(spark, data_dir)
        .groupBy("city", "load_ts")
        .count()
        .groupBy(check_index.alias("id"))
        .agg(
            *(
                F.sum(when(col("city") == city.code, col("count"))).alias(city.code)
                for city in (NY, JC)
            )
        )
    )
    ny_rows = zeroifnull(NY.code)
    jc_rows = zeroifnull(JC.code)
    checks = spark.range((as_of - first_check) // _WEEK + 1, numPartitions=1)
    return checks.join(new_row_counts, "id", "left").select(
        (timestamp_ntz_lit(first_check) + col("id") * week_interval).alias("check_at"),
        ny_rows.alias("ny_rows"),
        jc_rows.alias("jc_rows"),
        (ny_rows + jc_rows > 0).alias("run_weather"),
    )
