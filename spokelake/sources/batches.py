"""Parquet tables written in numbered, idempotent batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.sources import folders

DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch``. Only the latest committed attempt of each batch is visible to readers."""

    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> dict[int, str]:
        """Map each committed batch ID, in ascending order, to its directory relative to the table path."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/batch=*/attempt=*/{folders.SUCCESS_MARKER}"
        )
        attempts = sorted(
            (
                folders.parse_partition_number(path, "batch"),
                folders.parse_partition_number(path, "attempt"),
            )
            for path in markers
        )
        return {
            batch_id: f"batch={batch_id}/attempt={attempt}"
            for batch_id, attempt in attempts
        }

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        attempt_dir = folders.get_next_partition_path(
            self.spark, f"{self.path}/batch={batch_id}", "attempt"
        )
        df.write.partitionBy(*partition_by).option(
            folders.SUCCESS_MARKER_OPTION, True
        ).parquet(attempt_dir)

    def read(
        self, batch_ids: Container[int] | None = None, partitions: str = ""
    ) -> DataFrame:
        """Read the given committed batches (all by default), including the ``batch`` column.

        ``partitions`` is a glob for the partition directories to read within each batch. Unlike a filter, it gives
        the optimizer an accurate size estimate.
        """
        schema = f"{self.schema}, batch bigint"
        paths = folders.glob_paths(self.spark, self.pattern(batch_ids, partitions))
        if not paths:
            return create_local_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("attempt")
        )

    def pattern(
        self, batch_ids: Container[int] | None = None, partitions: str = ""
    ) -> str:
        """Return a glob pattern for the directories that ``read`` would scan."""
        batch_dirs = [
            batch_dir
            for batch_id, batch_dir in self.batches().items()
            if batch_ids is None or batch_id in batch_ids
        ]
        return f"{self.path}/{{{','.join(batch_dirs) or 'no-batch'}}}/{partitions}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that has one row per key and supports upserts.

    ``merge`` reduces its input to one row per key and must be commutative and associative, like a sum or
    a maximum. An upsert writes only its own keys, so its cost scales with the batch rather than the table,
    and reads merge the stored rows. A compacted snapshot is written every ``rewrite_every`` upserts to
    bound read amplification. Stored data is never modified in place.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: DataFrameTransform
    rewrite_every: int = 32

    @property
    def _snapshots(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/snapshots", self.schema)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/changes", self.schema)

    def _live_batches(self, before: float) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of later change batches, all less than ``before``."""
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id < before
        ][-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if max(snapshot_ids, default=-1) < batch_id < before
        ]

    def _merged(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        only: DataFrameTransform = lambda df: df,
    ) -> DataFrame:
        dfs = [
            self._changes.read(change_ids),
            *(self._snapshots.read([batch_id]) for batch_id in snapshot_ids),
        ]
        combined_df = only(union_by_name(dfs).drop("batch"))
        return (
            self.merge(combined_df)
            if len(snapshot_ids) + len(change_ids) > 1
            else combined_df
        )

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key, as ``batch_id``. Replaying a batch is idempotent."""
        snapshot_ids, change_ids = self._live_batches(before=batch_id)
        self._changes.write(batch_id, updates_df)
        if len(change_ids) + 1 >= self.rewrite_every:
            self._snapshots.write(
                batch_id, self._merged(snapshot_ids, [*change_ids, batch_id])
            )

    def read(
        self, before: float = math.inf, only: DataFrameTransform = lambda df: df
    ) -> DataFrame:
        """Read the current table, or its state before the given batch. ``only`` filters keys before the merge."""
        return self._merged(*self._live_batches(before), only)
