"""Reliability reports for scheduled tasks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from spokelake.functions.calendar import day_of, timestamp_ntz_lit
from spokelake.period import AS_OF
from spokelake.plans.ingest.refresh import TRIPS_TASK, WEATHER_TASK
from spokelake.sources.tables import read_table

_TASK_KEY = ["database_name", "name"]
_WEEK = timedelta(days=7)


def _next_success(
    success: Column, partition_cols: list[str], sort_key: Column
) -> Column:
    """Return the earliest success at or after each row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_key.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.min(success).over(window)


def _merge_failure_streaks(segments: DataFrame, *keys: str) -> DataFrame:
    return segments.groupBy(*_TASK_KEY, *keys, "ended_by").agg(
        F.min("first_run").alias("first_run"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failed_runs").alias("failed_runs"),
    )


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each task's streaks of consecutive failures and when it recovered, using each run's latest attempt.

    A streak consists of the failed runs that share the same next success. Runs are first aggregated into segments
    within each day. Only a day's first and last segments can cross a day boundary, so at most two rows per task and
    day reach the window partition covering the task's full history, regardless of how often the task runs.
    """
    is_failed = col("state") == "FAILED"
    run_key = struct("scheduled_time", "run_id")
    runs = (
        read_table(spark, data_dir, "task_runs")
        .groupBy("run_id", "name")
        .agg(
            max_by(struct("database_name", "state", "scheduled_time"), "attempt").alias(
                "last"
            )
        )
        .select("run_id", "name", "last.*", day_of("last.scheduled_time").alias("day"))
        .filter(col("state").isin("SUCCEEDED", "FAILED"))
        .withColumns(
            {
                "first_run": run_key,
                "last_failed_at": when(is_failed, col("scheduled_time")),
                "failed_runs": is_failed.cast("bigint"),
                "ended_by": _next_success(
                    when(~is_failed, run_key), [*_TASK_KEY, "day"], run_key
                ),
            }
        )
    )
    first_run = col("first_run")
    ended_by = col("ended_by")
    is_intraday = ended_by.isNotNull() & (
        first_run > F.min(first_run).over(Window.partitionBy(*_TASK_KEY, "day"))
    )
    segments = (
        _merge_failure_streaks(runs, "day")
        .withColumn("closed_on", when(is_intraday, col("day")))
        .withColumn(
            "ended_by", _next_success(ended_by, [*_TASK_KEY, "closed_on"], first_run)
        )
    )
    return (
        _merge_failure_streaks(segments, "closed_on")
        .filter(col("failed_runs") > 0)
        .select(
            *_TASK_KEY,
            first_run["run_id"].alias("first_run_id"),
            first_run["scheduled_time"].alias("first_failed_at"),
            "last_failed_at",
            "failed_runs",
            ended_by["scheduled_time"].alias("recovered_at"),
        )
    )


def task_schedule_audit(
    spark: SparkSession,
    data_dir: str,
    first_due: datetime = datetime(2024, 1, 7, 3),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Classify each deployment's weekly refreshes since its first run as missed, failed, incomplete or ok.

    The refresh is due weekly from ``first_due`` until ``as_of``. A week's verdict is based on its latest trip task
    run and the latest attempt of that run's weather task, regardless of when that attempt ran.
    """
    runs = read_table(spark, data_dir, "task_runs")
    n_weeks = (as_of - first_due) // _WEEK + 1
    elapsed_seconds = (col("scheduled_time") - timestamp_ntz_lit(first_due)).cast(
        "decimal(20, 6)"
    )
    parent_runs = (
        runs.withColumn(
            "week", floor(elapsed_seconds / int(_WEEK.total_seconds())).cast("int")
        )
        .filter((col("name") == TRIPS_TASK) & col("week").between(0, n_weeks - 1))
        .groupBy("database_name", "week")
        .agg(
            F.max(struct("scheduled_time", "run_id", "attempt", "state")).alias("last")
        )
        .select(
            "database_name",
            "week",
            "last.run_id",
            col("last.state").alias("parent_state"),
        )
    )
    child_runs = runs.filter(col("name") == WEATHER_TASK).groupBy(
        "database_name", "run_id"
    )
    child_runs = child_runs.agg(max_by("state", "attempt").alias("child_state"))
    # Gap-fill the missed weeks after each run. The window size is bounded by the number of weeks.
    next_run_week = lead("week", default=n_weeks).over(
        Window.partitionBy("database_name").orderBy("week")
    )
    has_run = col("weeks_since") == 0
    parent_state = col("parent_state")
    child_state = col("child_state")
    verdict = (
        when(~has_run, "missed")
        .when((parent_state == "FAILED") | (child_state == "FAILED"), "failed")
        .when(
            (parent_state == "SUCCEEDED") & child_state.isin("SUCCEEDED", "SKIPPED"),
            "ok",
        )
        .otherwise("incomplete")
    )
    return (
        parent_runs.join(child_runs, ["database_name", "run_id"], "left")
        .withColumn("weeks", sequence("week", next_run_week - 1))
        .select("*", posexplode("weeks").alias("weeks_since", "due_week"))
        .select(
            "database_name",
            (timestamp_ntz_lit(first_due) + col("due_week") * lit(_WEEK)).alias(
                "due_at"
            ),
            *(
                when(has_run, col(name)).alias(name)
                for name in ("run_id", "parent_state", "child_state")
            ),
            verdict.alias("verdict"),
        )
    )
