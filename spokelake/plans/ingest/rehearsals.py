"""Simulations of the loader's operating procedures: weekly runs, re-uploads, a restart and a reset.

Each replays the real uploads into a temporary lake and reports the resulting table state, so that a
procedure can be tested against a full stage before it is run in production.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from spokelake.functions.calendar import timestamp_ntz_lit
from spokelake.operators.frames import union_by_name
from spokelake.plans.ingest.loader import LoadSummary, load, write_records
from spokelake.plans.ingest.loads import load_feeds, union_table_reports
from spokelake.plans.ingest.refresh import refresh
from spokelake.sources import stages
from spokelake.sources.bronze import LOAD_SKIPPED, BronzeTable
from spokelake.sources.feeds import TRIPS_JC, TRIPS_NY
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table

RUN_TIMES = (
    datetime(2025, 6, 15, 3),
    datetime(2025, 6, 29, 3),
    datetime(2026, 4, 12, 3),
)


def _filter_uploads_as_of(uploads: DataFrame, as_of: datetime) -> DataFrame:
    return uploads.filter(col("modified_at") <= timestamp_ntz_lit(as_of))


def _count_rows_by_file(table: BronzeTable) -> DataFrame:
    """Return the checksum and current table row count for each file in the load history."""
    file_counts = table.files().join(
        table.read().groupBy("file_name").count(), "file_name", "left"
    )
    return file_counts.select("file_name", "md5", zeroifnull("count").alias("rows"))


def _summarize_tables(lake: Lake, summaries: dict[str, LoadSummary]) -> DataFrame:
    """Return each table's load outcome, load metrics (zero if skipped) and current row count."""

    def summarize_table(table: BronzeTable) -> DataFrame:
        summary = summaries.get(table.feed.table, LoadSummary())
        return table.read().select(
            lit("SUCCEEDED" if table.feed.table in summaries else "SKIPPED").alias(
                "outcome"
            ),
            lit(summary.files_taken).cast("bigint").alias("files_taken"),
            lit(summary.rows_loaded).cast("bigint").alias("rows_loaded"),
            count("*").alias("table_rows"),
        )

    return union_table_reports(lake, summarize_table)


def refresh_bronze_weekly(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run the refresh on the uploads as of each of ``run_times`` and return a summary per run and table."""
    lake = Lake.at(spark, None)
    uploads = read_table(spark, data_dir, "stage_files")
    reports = []
    for run_no, run_time in enumerate(run_times, start=1):
        summaries = refresh(lake, _filter_uploads_as_of(uploads, run_time), run_time)
        reports.append(
            _summarize_tables(lake, summaries).select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(reports)


def reload_changed_files(
    spark: SparkSession, data_dir: str, first_load_at: datetime = RUN_TIMES[0]
) -> DataFrame:
    """Load the feeds as of ``first_load_at``, then load the latest uploads and report the change to each file."""
    lake = Lake.at(spark, None)
    uploads = read_table(spark, data_dir, "stage_files")
    load_feeds(lake, _filter_uploads_as_of(uploads, first_load_at))
    before = union_table_reports(lake, _count_rows_by_file).withColumnsRenamed(
        {"md5": "md5_before", "rows": "rows_before"}
    )
    load_feeds(lake, uploads)
    previous_md5 = col("md5_before")
    action = (
        when(previous_md5.isNull(), "new")
        .when(previous_md5 == col("md5"), "unchanged")
        .otherwise("replaced")
    )
    return (
        union_table_reports(lake, _count_rows_by_file)
        .join(before, ["table_name", "file_name"], "left")
        .select(
            "table_name",
            "file_name",
            action.alias("action"),
            zeroifnull("rows_before").alias("rows_before"),
            col("rows").alias("rows_after"),
        )
    )


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2025, 6, 15)
) -> DataFrame:
    """Interrupt a New York load before its history is written, rerun it twice, and reconcile table and history.

    The interrupted load processes the files last modified before ``stopped_at``.
    """
    lake = Lake.at(spark, None)
    uploads = read_table(spark, data_dir, "stage_files")
    initial_keys = stages.get_latest_upload_keys(
        uploads.filter(TRIPS_NY.accepts())
    ).filter(col("modified_at") < timestamp_ntz_lit(stopped_at))
    write_records(lake.bronze(TRIPS_NY), stages.with_content(initial_keys, uploads))
    for _restart in range(2):
        load(lake.bronze(TRIPS_NY), uploads)
    table = lake.bronze(TRIPS_NY)
    history_counts = (
        table.history.read()
        .filter(col("status") != LOAD_SKIPPED)
        .groupBy("file_name")
        .agg(
            count("*").alias("history_entries"),
            F.sum("row_count").alias("history_rows"),
        )
    )
    return history_counts.join(
        table.read().groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        zeroifnull("count").alias("table_rows"),
        "history_entries",
        "history_rows",
    )


def reset_and_reload_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load the bronze tables, recreate the Jersey City table, reload, and report on each phase."""
    lake = Lake.at(spark, None)
    uploads = read_table(spark, data_dir, "stage_files")

    def build_report(phase: str, summaries: dict[str, LoadSummary]) -> DataFrame:
        table_stats = _summarize_tables(lake, summaries)
        return table_stats.select(
            lit(phase).alias("phase"), "table_name", "table_rows", "files_taken"
        )

    lake.set_up()
    reports = [
        build_report("created", {}),
        build_report("loaded", load_feeds(lake, uploads)),
    ]
    lake.bronze(TRIPS_JC).recreate()
    return union_by_name(
        [
            *reports,
            build_report("reset", {}),
            build_report("reloaded", load_feeds(lake, uploads)),
        ]
    )
