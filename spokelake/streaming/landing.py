"""Incremental ingestion of the Jersey City files as they are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from spokelake.plans.ingest.loader import load
from spokelake.sources.feeds import TRIPS_JC
from spokelake.sources.lake import Lake
from spokelake.sources.tables import stream_table
from spokelake.streaming.runner import run_stream


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load each micro-batch of landing uploads into the bronze table and return the table's per-file counts.

    The loader only accepts uploads newer than those it has seen, so out-of-order uploads and replays are safe.
    """
    lake = Lake.at(spark, lake_dir)
    table = lake.bronze(TRIPS_JC)
    uploads = stream_table(spark, data_dir, "stage_files").filter(TRIPS_JC.accepts())
    run_stream(
        uploads,
        table.state_folder("landing_ingest"),
        lambda batch_df, _batch_id: load(table, batch_df),
    )
    counts_by_file = (
        table.read()
        .groupBy("file_name")
        .agg(count("*").alias("num_rows"), count_distinct("ride_id").alias("ride_ids"))
    )
    return (
        table.files()
        .join(counts_by_file, "file_name", "left")
        .select(
            col("file_name").alias("path"),
            "file_id",
            zeroifnull("num_rows").alias("num_rows"),
            zeroifnull("ride_ids").alias("ride_ids"),
            (col("row_parsed") - col("row_count")).alias("rejected"),
        )
    )
