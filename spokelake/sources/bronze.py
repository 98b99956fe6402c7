"""A bronze table with its quarantine, load history and consumer offsets.

    <table>/generation=G/records/batch=N/attempt=A/outcome=accepted    accepted rows of load N
                                                   outcome=rejected    quarantined records
                                                   outcome=piece       raw text of oversized records
                                                   outcome=file        files examined by the load
                         history/batch=N/attempt=A/replaces=M          one row per file of load N
                         positions/<consumer>/batch=N                  consumer offset

A load is committed once its history is written. Loads are immutable: the history records which earlier load M
of a file is superseded (0 for none), and reads exclude those rows. Replacing a file therefore writes only that
file's data, and an interrupted load never leaves a file partially replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when, zeroifnull

from spokelake import schemas
from spokelake.operators.frames import create_local_df
from spokelake.sources import folders
from spokelake.sources.batches import BatchTable
from spokelake.sources.feeds import Feed

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"
LOAD_SKIPPED = "LOAD_SKIPPED"

HISTORY_SCHEMA = f"{schemas.LOAD_HISTORY_SCHEMA}, modified_at timestamp_ntz, file_id bigint, md5 string, replaces bigint"
_POSITION_FIELDS = "entry_no: int, member: string, line_no: bigint"
_REJECT_FIELDS = f"{_POSITION_FIELDS}, reason: string, field_no: int, raw_text: string, pieces: bigint"
_PIECE_FIELDS = f"{_POSITION_FIELDS}, piece_no: bigint, raw_text: string"
_FILE_FIELDS = "modified_at: timestamp_ntz, file_id: bigint, md5: string, unchanged: boolean, replaces: bigint, error: string"


class BronzeTable:
    """The raw table for one feed. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        self.spark = spark
        self.path = path
        self.feed = feed
        self._row_schema = f"{schemas.build_string_schema(feed.format.fields)}, {schemas.LINEAGE_SCHEMA}"
        self.generation = folders.get_max_partition_number(spark, path, "generation")

    @property
    def _folder(self) -> str:
        return f"{self.path}/generation={self.generation}"

    @property
    def records(self) -> BatchTable:
        outcome_schema = f"reject struct<{_REJECT_FIELDS}>, piece struct<{_PIECE_FIELDS}>, file struct<{_FILE_FIELDS}>, outcome string"
        return BatchTable(
            self.spark,
            f"{self._folder}/records",
            f"{self._row_schema}, file_name string, {outcome_schema}",
        )

    @property
    def history(self) -> BatchTable:
        return BatchTable(self.spark, f"{self._folder}/history", HISTORY_SCHEMA)

    def recreate(self) -> None:
        """Start a new generation with no rows, history or consumer offsets. The old generation stays on disk."""
        self.generation += 1
        empty_df = create_local_df(self.spark, self._row_schema)
        empty_df.write.parquet(
            f"{self.records.path}/batch=0/attempt=1/outcome=accepted"
        )

    def last_load(self) -> int:
        """Return the batch ID of the latest committed load, or 0 if there is none."""
        return max(self.history.batches(), default=0)

    def _current(self, outcome: str) -> DataFrame:
        committed_batches = self.history.batches()
        superseded_df = self.history.read(committed_batches, "replaces=[1-9]*").select(
            "file_name", col("replaces").alias("batch")
        )
        return self.records.read(committed_batches, f"outcome={outcome}").join(
            superseded_df, ["file_name", "batch"], "anti"
        )

    def read(self) -> DataFrame:
        """Return current rows with the feed's fields, ``source_file``, ``load_ts`` and ``file_name`` (the path)."""
        return self._current("accepted").select(
            *self.feed.format.fields, "source_file", "load_ts", "file_name"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records of the current files, with their source position, reason and ``raw_text``.

        Records longer than a block have a ``pieces`` count instead of ``raw_text``; see ``quarantined_text``.
        """
        return self._current("rejected").select("file_name", "reject.*", "load_ts")

    def quarantined_text(self) -> DataFrame:
        """Return the full text of each rejected record as ``raw_text`` pieces to concatenate in ``piece_no`` order."""
        join_keys = ["file_name", "entry_no", "line_no"]
        rejected_df = self.quarantine()
        pieces_df = (
            self._current("piece")
            .select("file_name", "piece.*")
            .join(rejected_df.filter("pieces > 0"), join_keys, "semi")
        )
        return pieces_df.unionByName(
            rejected_df.filter(isnull("pieces"))
            .withColumn("piece_no", lit(1))
            .select(pieces_df.columns)
        )

    def files(self) -> DataFrame:
        """Return each file's latest upload metadata, with the result and ``batch`` of its latest non-skipped load."""
        load_result = struct(
            "status",
            "row_count",
            "row_parsed",
            "error_count",
            "first_error_message",
            "batch",
        )
        return (
            self.history.read()
            .groupBy("file_name")
            .agg(
                max_by(struct("modified_at", "file_id", "md5"), "batch").alias("seen"),
                max_by(
                    load_result, when(col("status") != LOAD_SKIPPED, col("batch"))
                ).alias("taken"),
            )
            .select("file_name", "seen.*", "taken.*")
        )

    def inserted_rows_path(self) -> str:
        """Return a glob pattern for the append-only change feed: all inserted rows, including superseded ones."""
        return self.records.pattern(self.history.batches(), "outcome=accepted")

    def state_folder(self, owner: str) -> str:
        """Return the state directory of a consumer or ingestion stream. Recreating the table resets this state."""
        return f"{self._folder}/positions/{owner}"

    def position(self, consumer: str) -> int:
        """Return the consumer's offset: the batch ID of the last load it has read."""
        return folders.get_max_partition_number(
            self.spark, self.state_folder(consumer), "batch"
        )

    def unread_rows(self, consumer: str) -> int:
        """Count rows inserted after the consumer's offset. Reads only the history and does not advance the offset."""
        unread_batch_ids = range(self.position(consumer) + 1, self.last_load() + 1)
        return (
            self.history.read(unread_batch_ids)
            .agg(zeroifnull(F.sum("row_count")))
            .first()[0]
            if unread_batch_ids
            else 0
        )

    def advance(self, consumer: str) -> None:
        """Advance the consumer's offset to the latest committed load."""
        folders.touch(
            self.spark, f"{self.state_folder(consumer)}/batch={self.last_load()}"
        )
