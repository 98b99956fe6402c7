"""Data lake layout: one root folder for stages, the bronze, silver and gold layers, reports and streaming state.

Tables are never overwritten in place. Replacing a table writes a new version folder next to the old one, so a
failed job leaves the previous version intact and files are never deleted while a reader is using them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokelake import schemas
from spokelake.functions.calendar import utc_now
from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.session import run_concurrently, create_scratch_folder
from spokelake.sources import folders, stages
from spokelake.sources.bronze import BronzeTable
from spokelake.sources.feeds import FEED_BY_TABLE, FEEDS, Feed

LOG_TABLES = ("load_log", "task_runs")
BRONZE_TABLES = (*FEED_BY_TABLE, "load_history", *LOG_TABLES)
_MAX_DETAILS_LENGTH = 1024


@dataclass(frozen=True)
class RunLogEntry:
    """A run log entry. ``run_ts`` defaults to the entry's creation time."""

    task_name: str
    outcome: str
    details: str
    run_ts: datetime = field(default_factory=utc_now)


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version, invisible to readers. Holds one table or several named parts committed together."""

    folder: str

    def write(self, df: DataFrame, part: str = "") -> DataFrame:
        """Write the table, or one part, and read it back."""
        path = f"{self.folder}/{part}"
        df.write.option(folders.SUCCESS_MARKER_OPTION, bool(part)).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """The tables under one root folder. Each table supports a single writer and any number of readers."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, lake_dir: str | None) -> Lake:
        """Return the lake at ``lake_dir`` or, if unset, an empty temporary lake that lasts until the application ends."""
        return cls(
            spark,
            lake_dir.rstrip("/") if lake_dir else create_scratch_folder(spark, "lake"),
        )

    def path(self, *segments: str) -> str:
        return "/".join((self.root, *segments))

    def bronze(self, feed: Feed) -> BronzeTable:
        return BronzeTable(self.spark, self.path("bronze", feed.table), feed)

    def set_up(self) -> None:
        """Create or replace the bronze tables and the run log as empty tables with their fixed schemas."""
        run_concurrently(self.spark, lambda feed: self.bronze(feed).recreate(), FEEDS)
        self.publish(
            "bronze", "load_log", create_local_df(self.spark, schemas.RUN_LOG_SCHEMA)
        )

    def stage_folders(
        self, external_stages: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Map each stage to its folder. Entries in ``external_stages`` override the lake's ``stages/<stage>``."""
        internal_stages = {
            posixpath.basename(folder): folder
            for folder in folders.glob_paths(self.spark, self.path("stages", "*"))
        }
        return {**internal_stages, **(external_stages or {})}

    def uploads(self, external_stages: Mapping[str, str] | None = None) -> DataFrame:
        """List the files currently in the ``stage_folders``."""
        return stages.read_folders(self.spark, self.stage_folders(external_stages))

    @contextmanager
    def publishing(self, layer: str, table_name: str) -> Iterator[PendingVersion]:
        """Yield a new version to write and validate, then commit it atomically unless the block raises."""
        pending_version = PendingVersion(
            folders.get_next_partition_path(
                self.spark, self.path(layer, table_name), "version"
            )
        )
        yield pending_version
        folders.touch(self.spark, f"{pending_version.folder}/{folders.SUCCESS_MARKER}")

    def publish(self, layer: str, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. It atomically replaces any previous version once the write completes."""
        with self.publishing(layer, table_name) as pending_version:
            return pending_version.write(df)

    def published(self, layer: str, table_name: str, schema: str) -> DataFrame:
        """Read a published table or log, returning an empty DataFrame if it does not exist yet."""
        if folders.exists(self.spark, folder := self.location(layer, table_name)):
            return self.spark.read.schema(schema).parquet(folder)
        return create_local_df(self.spark, schema)

    def location(self, layer: str, table_name: str) -> str:
        """Return the Parquet folder for the current version of a published table or log."""
        version = folders.get_max_partition_number(
            self.spark, self.path(layer, table_name), "version", folders.SUCCESS_MARKER
        )
        return self.path(layer, table_name, f"version={version}")

    def log_steps(self, *entries: RunLogEntry) -> None:
        """Append entries to the run log in a single write."""
        rows = (
            (
                entry.run_ts,
                entry.task_name,
                entry.outcome,
                entry.details[:_MAX_DETAILS_LENGTH],
            )
            for entry in entries
        )
        self._append("load_log", rows)

    def log_task_run(
        self,
        run_id: int,
        task_name: str,
        state: str,
        scheduled_time: datetime | None,
        error_message: str | None,
    ) -> None:
        """Append a just-finished task run to the task history, using the lake's folder name as the deployment name."""
        deployment = posixpath.basename(self.root)
        end_time = utc_now()
        self._append(
            "task_runs",
            [
                (
                    run_id,
                    task_name,
                    1,
                    deployment,
                    state,
                    scheduled_time or end_time,
                    end_time,
                    error_message,
                )
            ],
        )

    def _append(self, log_table: str, rows: Iterable[tuple]) -> None:
        df = create_local_df(self.spark, schemas.TABLE_SCHEMAS[log_table], rows)
        df.coalesce(1).write.mode("append").parquet(self.location("bronze", log_table))

    def read(self, table_name: str) -> DataFrame:
        """Read one of ``BRONZE_TABLES``, selecting exactly the columns of its fixed schema."""
        schema = schemas.TABLE_SCHEMAS[table_name]
        if table_name in FEED_BY_TABLE:
            df = self.bronze(FEED_BY_TABLE[table_name]).read()
        elif table_name == "load_history":
            df = union_by_name(
                self.bronze(feed).history.read() for feed in FEED_BY_TABLE.values()
            )
        else:
            df = self.published("bronze", table_name, schema)
        return df.select(StructType.fromDDL(schema).names)

    def create_views(self) -> None:
        """Register the bronze tables and all published tables as temporary views named ``<layer>_<table>``."""
        for table_name in BRONZE_TABLES:
            self.read(table_name).createOrReplaceTempView(f"bronze_{table_name}")
        markers = folders.glob_paths(
            self.spark,
            self.path(
                "{silver,gold,reports}", "*", "version=*", folders.SUCCESS_MARKER
            ),
        )
        for layer, table_name in {
            tuple(marker.split("/")[-4:-2]) for marker in markers
        }:
            folder = self.location(layer, table_name)
            parts = [
                marker.split("/")[-2]
                for marker in folders.glob_paths(
                    self.spark, f"{folder}/*/{folders.SUCCESS_MARKER}"
                )
            ]
            for part in parts or [""]:
                self.spark.read.parquet(f"{folder}/{part}").createOrReplaceTempView(
                    f"{layer}_{part or table_name}"
                )
