"""Change feeds: every row appended to a trip table is delivered to a consumer exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokelake.cities import CITIES
from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.schemas import TABLE_SCHEMAS
from spokelake.session import run_concurrently
from spokelake.sources import folders
from spokelake.sources.lake import Lake
from spokelake.sources.tables import get_appended_files, stream_table
from spokelake.streaming.runner import list_committed_files, append_stream_to_files

_log = logging.getLogger(__name__)


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


class ChangeFeed:
    """A single consumer's change feed for one table. The feed resets if the table is recreated."""

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, folder: str
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.table = table
        self.folder = f"{folder}/generation={get_appended_files(spark, data_dir, table).generation}"

    def unread_rows(self) -> int:
        """Count the undelivered rows. Reads only Parquet footers and does not advance the checkpoint."""
        if not (unread_files := self._unread_files()):
            return 0
        appended_df = self._appended()
        if len(unread_files) < len(appended_df.inputFiles()):
            # Filtering on the file path prunes files from the listing before any are opened.
            appended_df = appended_df.filter(
                col("_metadata.file_path").isin(*map(_normalize_uri, unread_files))
            )
        return appended_df.count()

    def read(self, read_no: int) -> None:
        """Deliver any unread rows to the sink, tagged with ``read_no``."""
        unread_count = self.unread_rows()
        _log.info(
            "%s has %d unread rows before read %d.", self.table, unread_count, read_no
        )
        if unread_count or self._unread_files():
            changes = stream_table(self.spark, self.data_dir, self.table)
            append_stream_to_files(
                changes.select(lit(read_no).alias("read_no"), "*"), self.folder
            )

    def delivered(self) -> DataFrame:
        return self._rows_at(
            f"{self.folder}/sink", f"read_no int, {TABLE_SCHEMAS[self.table]}"
        )

    def _appended(self) -> DataFrame:
        return self._rows_at(
            get_appended_files(self.spark, self.data_dir, self.table).pattern,
            TABLE_SCHEMAS[self.table],
        )

    def _unread_files(self) -> set[str]:
        return set(self._appended().inputFiles()) - list_committed_files(
            self.spark, self.folder
        )

    def _rows_at(self, pattern: str, schema: str) -> DataFrame:
        paths = folders.glob_paths(self.spark, pattern)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, schema)
        )


def deliver_trip_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Consume both trip tables' change feeds once and return all rows delivered so far with their ``read_no``."""
    folder = Lake.at(spark, lake_dir).path("streams", "trip_changes")
    read_no = folders.get_max_partition_number(spark, folder, "read") + 1
    feeds = {
        city.code: ChangeFeed(spark, data_dir, city.table, f"{folder}/{city.table}")
        for city in CITIES
    }
    run_concurrently(spark, lambda feed: feed.read(read_no), feeds.values())
    folders.touch(spark, f"{folder}/read={read_no}")
    return union_by_name(
        feed.delivered().select(lit(city_code).alias("city"), "*")
        for city_code, feed in feeds.items()
    )
