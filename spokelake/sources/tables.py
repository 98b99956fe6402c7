"""Batch and streaming readers for the jobs' input tables.

``data_dir`` is either a folder with one ``<table>.parquet`` per table, such as a warehouse
export, or the root of a lake loaded by this package. Every job reads both in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokelake.cities import CITIES
from spokelake.operators.frames import union_by_name
from spokelake.schemas import TABLE_SCHEMAS
from spokelake.sources import folders
from spokelake.sources.feeds import FEED_BY_TABLE
from spokelake.sources.lake import BRONZE_TABLES, Lake

_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of bounded size, each committed as it completes.
    "maxBytesPerTrigger": str(512 << 30),
    # By default Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}


class AppendedFiles(NamedTuple):
    """A glob for the files holding all rows appended to a table, and the number of times the table was recreated."""

    pattern: str
    generation: int


def _is_in_lake(
    spark: SparkSession, data_dir: str, table_name: str, layer: str
) -> bool:
    return folders.exists(spark, f"{data_dir}/{layer}") and not folders.exists(
        spark, f"{data_dir}/{table_name}.parquet"
    )


def uses_stage_folders(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether ``data_dir`` is a lake without the given file table, so its stage folders are read instead."""
    return any(
        _is_in_lake(spark, data_dir, table_name, layer)
        for layer in ("stages", "bronze")
    )


def _union_cities(read_fn: Callable[[str], DataFrame]) -> DataFrame:
    return union_by_name(
        read_fn(city.table).select(lit(city.code).alias("city"), "*") for city in CITIES
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if table_name in BRONZE_TABLES and _is_in_lake(
        spark, data_dir, table_name, "bronze"
    ):
        return Lake.at(spark, data_dir).read(table_name)
    if table_name == "stage_files" and uses_stage_folders(spark, data_dir, table_name):
        return Lake.at(spark, data_dir).uploads()
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_uploads(
    spark: SparkSession, data_dir: str, external_stages: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the staged files. Folders in ``external_stages`` are read together with the lake's own stages."""
    return (
        Lake.at(spark, data_dir).uploads(external_stages)
        if external_stages
        else read_table(spark, data_dir, "stage_files")
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rides of both cities, adding a ``city`` column."""
    return _union_cities(lambda table_name: read_table(spark, data_dir, table_name))


def get_appended_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> AppendedFiles:
    if table_name in FEED_BY_TABLE and _is_in_lake(
        spark, data_dir, table_name, "bronze"
    ):
        table = Lake.at(spark, data_dir).bronze(FEED_BY_TABLE[table_name])
        return AppendedFiles(table.inserted_rows_path(), table.generation)
    if not folders.exists(spark, path := f"{data_dir}/{table_name}.parquet"):
        raise FileNotFoundError(path)
    # The streaming file source rejects a plain path to a single-file table, but accepts a glob that matches it.
    return AppendedFiles(f"{data_dir}/{{{table_name}.parquet}}", generation=0)


def get_stream_folder(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    stream_name: str,
    *source_tables: str,
) -> str:
    """Return the folder for a stream's checkpoint and sink. Recreating any of ``source_tables`` resets the stream."""
    generations = "-".join(
        str(get_appended_files(spark, data_dir, table_name).generation)
        for table_name in source_tables
    )
    return Lake.at(spark, lake_dir).path(
        "streams", stream_name, f"generations-{generations}"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream the rows appended to a table, using the table's fixed schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        **_STREAM_OPTIONS
    )
    return reader.parquet(get_appended_files(spark, data_dir, table_name).pattern)


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the appended rides of both cities as one stream, adding a ``city`` column."""
    return _union_cities(lambda table_name: stream_table(spark, data_dir, table_name))
