"""Change detection and deduplication for monthly files that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lag,
    lead,
    struct,
    when,
)

from spokelake import schemas
from spokelake.functions.values import fingerprint
from spokelake.operators.frames import prune_for_join
from spokelake.session import materialize
from spokelake.sources import folders
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_trips

_FILE_KEY = ["city", "source_file"]


def file_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which rides each load of a file added, removed or changed, compared with the file's previous load."""
    trips = read_trips(spark, data_dir)
    window = Window.partitionBy(*_FILE_KEY).orderBy("load_ts")
    loads = trips.select(*_FILE_KEY, "load_ts").distinct()
    loads = loads.withColumns(
        {"previous": lag("load_ts").over(window), "next": lead("load_ts").over(window)}
    )
    repeated_loads = materialize(
        loads.dropna(how="all", subset=["previous", "next"]), "repeated-loads"
    )
    # Each row is compared twice: against the previous load and against the next load.
    comparisons = array(
        struct(col("previous").alias("earlier"), col("load_ts").alias("later")),
        struct(col("load_ts").alias("earlier"), col("next").alias("later")),
    )
    is_later = col("load_ts") == col("later")
    records = (
        prune_for_join(trips, repeated_loads, "source_file")
        .filter(col("ride_id").isNotNull())
        .withColumn("record", fingerprint(*schemas.RIDE_FIELDS))
        .join(repeated_loads, [*_FILE_KEY, "load_ts"])
        .select("*", inline(comparisons))
        .dropna(subset=["earlier", "later"])
        .groupBy(*_FILE_KEY, "earlier", "later", "ride_id", "record")
        .agg(
            bool_or(~is_later).alias("in_earlier"), bool_or(is_later).alias("in_later")
        )
    )
    change_type = (
        when(~bool_or("in_earlier"), "added")
        .when(~bool_or("in_later"), "removed")
        .when(bool_or(col("in_earlier") != col("in_later")), "changed")
    )
    return (
        records.groupBy(*_FILE_KEY, "earlier", "later", "ride_id")
        .agg(change_type.alias("change"))
        .dropna(subset=["change"])
        .select(*_FILE_KEY, "later", "ride_id", "change", "earlier")
        .withColumnsRenamed({"later": "load_ts", "earlier": "previous_load_ts"})
    )


def compact(trips: DataFrame, path: str) -> DataFrame:
    """Copy the raw rows to the new folder ``path`` and keep only each file's latest load in the copy.

    Reloaded files go into a separate partition, and only that partition is overwritten. Returns each file's
    ``loads``, ``kept_load_ts``, ``rows_before`` and ``rows_after`` (counted from the copy).
    """
    spark = trips.sparkSession
    is_reloaded = col("reloaded")
    file_stats = materialize(
        trips.groupBy(*_FILE_KEY, "load_ts")
        .count()
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("loads"),
            F.max("load_ts").alias("kept_load_ts"),
            F.sum("count").alias("rows_before"),
        ),
        "files",
    )
    flagged_trips = trips.join(file_stats, _FILE_KEY).select(
        *trips.columns, (col("loads") > 1).alias("reloaded")
    )
    flagged_trips.write.partitionBy("reloaded").parquet(path)

    def read_copy() -> DataFrame:
        return spark.read.schema(flagged_trips.schema).parquet(path)

    latest_loads = file_stats.select(*_FILE_KEY, col("kept_load_ts").alias("load_ts"))
    deduped = (
        read_copy()
        .filter(is_reloaded)
        .join(latest_loads, latest_loads.columns, "semi")
        .select(flagged_trips.columns)
    )
    deduped.write.partitionBy("reloaded").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return file_stats.join(
        read_copy().groupBy(*_FILE_KEY).agg(count("*").alias("rows_after")), _FILE_KEY
    )


def compact_reloaded_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate reloaded months in a copy of the trip tables and return each file's row counts before and after."""
    path = folders.get_next_partition_path(
        spark, Lake.at(spark, lake_dir).path("work", "compacted_trips"), "version"
    )
    return compact(read_trips(spark, data_dir), path)
