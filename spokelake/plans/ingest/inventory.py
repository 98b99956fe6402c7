"""Pre-load inventory of the stage folders in storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    substr,
    when,
    zeroifnull,
)

from spokelake.functions.names import base_name, folder_name, full_match
from spokelake.plans.ingest.stage_reports import REQUIRED_WEATHER_FILE_PATTERNS
from spokelake.sources import folders
from spokelake.sources.feeds import WEATHER_STATION, target_table
from spokelake.sources.lake import Lake
from spokelake.sources.stages import as_bucket_listing, read_folders


def build_stage_inventory(lake: Lake, stage_folders: Mapping[str, str]) -> DataFrame:
    """Publish the file listing as ``reports/stage_listing`` and return counts and sizes of all and of required files.

    Returns one row per stage and non-empty folder, plus a total row per stage with a null folder. A file is required
    if a feed accepts it or it is a city station's weather file. If both weather layouts have required files,
    ``lighter`` flags the stage total with the fewest required bytes. File contents are not read.
    """
    listing = lake.publish(
        "reports",
        "stage_listing",
        as_bucket_listing(read_folders(lake.spark, stage_folders)),
    )
    stage = col("stage")
    size = col("size").cast("bigint")
    roots = {
        name: folders.qualify_path(lake.spark, folder).rstrip("/")
        for name, folder in stage_folders.items()
    }
    path_start = coalesce(
        *(when(stage == name, len(root) + 2) for name, root in roots.items()), lit(1)
    )
    is_city_station = (stage == WEATHER_STATION.stage) & full_match(
        base_name("path"), REQUIRED_WEATHER_FILE_PATTERNS[WEATHER_STATION.stage]
    )
    is_required = target_table().isNotNull() | is_city_station
    sizes = (
        listing.withColumnRenamed("listed_stage", "stage")
        .withColumn("path", substr("name_stage", path_start))
        .select(
            "stage",
            folder_name("path").alias("folder"),
            size,
            when(is_required, size).alias("needed_size"),
        )
        .groupingSets([("stage", "folder"), ("stage",)], "stage", "folder")
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            count("needed_size").alias("needed_files"),
            zeroifnull(F.sum("needed_size")).alias("needed_bytes"),
        )
    )
    # Stage totals all have a null folder, so they fall into one small window partition.
    window = Window.partitionBy("folder")
    is_candidate = (
        isnull("folder")
        & stage.isin(*REQUIRED_WEATHER_FILE_PATTERNS)
        & (col("needed_files") > 0)
    )
    layout_bytes = when(is_candidate, col("needed_bytes"))
    return sizes.withColumn(
        "lighter",
        when(
            count(layout_bytes).over(window) == 2,
            layout_bytes == F.min(layout_bytes).over(window),
        ),
    )
