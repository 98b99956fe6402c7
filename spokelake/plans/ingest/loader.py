"""Incremental load of a single feed into its bronze table.

A load has two steps. ``write_records`` parses new or changed files and writes their accepted records,
rejected records and one metadata row per file in a single pass. ``record_history`` then derives the
load history from that batch. If a run is interrupted between the steps, the next run commits the pending
batch to the history before continuing, so no file is parsed twice and no row is lost or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from spokelake.functions.calendar import timestamp_ntz_lit, now
from spokelake.functions.names import base_name
from spokelake.session import materialize_with_metrics
from spokelake.sources import stages
from spokelake.sources.bronze import (
    LOAD_FAILED,
    LOAD_SKIPPED,
    LOADED,
    PARTIALLY_LOADED,
    BronzeTable,
)
from spokelake.sources.csv_records import read_records

_ROW_POSITION_COLUMNS = ("entry_no", "member", "line_no")
_FILE_METADATA_COLUMNS = ("modified_at", "file_id", "md5", "unchanged", "replaces")


@dataclass(frozen=True)
class LoadSummary:
    """Metrics for a load. ``files_taken`` excludes files re-uploaded with identical content."""

    files_taken: int = 0
    rows_loaded: int = 0
    errors: int = 0

    def __add__(self, other: LoadSummary) -> LoadSummary:
        return LoadSummary(
            self.files_taken + other.files_taken,
            self.rows_loaded + other.rows_loaded,
            self.errors + other.errors,
        )

    def __str__(self) -> str:
        return f"{self.rows_loaded} rows loaded from {self.files_taken} files, {self.errors} errors"


def load(
    table: BronzeTable, uploads: DataFrame, load_ts: datetime | None = None
) -> LoadSummary:
    """Incrementally load the feed's uploads into the table.

    New files are loaded. A newer upload of a known file is skipped if its content is unchanged; otherwise it
    replaces the file's rows, even if it yields no rows itself. Uploads older than the last seen version are ignored.
    Rows are stamped with ``load_ts``, which defaults to the current UTC time.
    """
    recovered_summary = record_history(table)
    write_records(table, uploads, load_ts)
    return recovered_summary + record_history(table)


def _find_new_uploads(table: BronzeTable, uploads: DataFrame) -> DataFrame:
    """Return the latest upload key of each new or re-uploaded file, with its previous checksum and batch, if any."""
    latest_uploads = stages.get_latest_upload_keys(uploads)
    if not table.last_load():
        return latest_uploads.withColumn(
            "held", lit(None).cast("struct<md5: string, batch: bigint>")
        )
    known = (
        table.files()
        .select("file_name", stages.version(), struct("md5", "batch"))
        .toDF("path", "seen", "held")
    )
    is_newer = col("seen").isNull() | (stages.version() > col("seen"))
    return latest_uploads.join(known, "path", "left").filter(is_newer).drop("seen")


def write_records(
    table: BronzeTable, uploads: DataFrame, load_ts: datetime | None = None
) -> None:
    """Write the records from any new uploads with a single ``load_ts`` (step 1 of a load)."""
    feed = table.feed
    bytes_col = stages.get_bytes_column_name(uploads)
    uploads = uploads.filter(feed.accepts())
    new_uploads, metrics = materialize_with_metrics(
        _find_new_uploads(table, uploads),
        "unseen-files",
        earliest=F.min("modified_at"),
        files=count("*"),
    )
    if metrics["earliest"] is None:
        return
    # This predicate is pushed down to the scan, which avoids reading the content of older uploads.
    recent_uploads = uploads.filter(
        col("modified_at") >= timestamp_ntz_lit(metrics["earliest"])
    )
    is_changed = ~col("unchanged")
    files = (
        stages.with_checksums(
            recent_uploads.join(new_uploads, stages.UPLOAD_KEY), metrics["files"]
        )
        .withColumn("unchanged", col("md5").eqNullSafe(col("held.md5")))
        .withColumn("replaces", zeroifnull(when(is_changed, col("held.batch"))))
        .select(
            col("path").alias("file_name"),
            base_name("path").alias("source_file"),
            *_FILE_METADATA_COLUMNS,
            when(is_changed, col(bytes_col)).alias(bytes_col),
        )
    )
    records = read_records(files, feed.format, n_files=metrics["files"]).select(
        *feed.format.fields,
        "source_file",
        (timestamp_ntz_lit(load_ts) if load_ts else now()).alias("load_ts"),
        "file_name",
        _struct_if_outcome(
            "rejected",
            *_ROW_POSITION_COLUMNS,
            "reason",
            "field_no",
            "raw_text",
            "pieces",
        ).alias("reject"),
        _struct_if_outcome(
            "piece", *_ROW_POSITION_COLUMNS, "piece_no", "raw_text"
        ).alias("piece"),
        _struct_if_outcome("file", *_FILE_METADATA_COLUMNS, "error").alias("file"),
        "outcome",
    )
    table.records.write(table.last_load() + 1, records, partition_by=["outcome"])


def _struct_if_outcome(outcome: str, *columns: str) -> Column:
    return when(col("outcome") == outcome, struct(*columns))


def record_history(table: BronzeTable) -> LoadSummary:
    """Commit the pending batch, if any, by writing each file's outcome to the load history (step 2 of a load)."""
    batch_id = table.last_load() + 1
    if batch_id not in table.records.batches():
        return LoadSummary()
    observation = Observation()
    history = _aggregate_file_outcomes(
        table.records.read([batch_id]), table.feed.history_name
    ).observe(
        observation,
        count_if(col("status") != LOAD_SKIPPED).alias("files_taken"),
        zeroifnull(F.sum("row_count")).alias("rows_loaded"),
        zeroifnull(F.sum("error_count")).alias("errors"),
    )
    table.history.write(batch_id, history, partition_by=["replaces"])
    return LoadSummary(**observation.get)


def _aggregate_file_outcomes(records: DataFrame, table_name: str) -> DataFrame:
    outcome = col("outcome")
    accepted_counts = (
        records.filter(outcome == "accepted")
        .groupBy("file_name")
        .agg(count("*").alias("accepted"))
    )
    message = concat_ws(
        ", ",
        "reject.reason",
        "reject.member",
        concat(lit("line "), "reject.line_no"),
        concat(lit("field "), "reject.field_no"),
    )
    file_stats = (
        records.filter(outcome.isin("rejected", "file"))
        .unionByName(accepted_counts, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("file").alias("file"),
            F.max("load_ts").alias("last_load_time"),
            zeroifnull(F.sum("accepted")).alias("accepted"),
            count("reject.reason").alias("rejected"),
            min_by(
                message,
                _struct_if_outcome("rejected", "reject.entry_no", "reject.line_no"),
            ).alias("first_reject"),
        )
    )
    row_count = col("accepted")
    is_changed = ~col("file.unchanged")
    error_count = col("rejected") + col("file.error").isNotNull().cast("bigint")
    status = (
        when(~is_changed, LOAD_SKIPPED)
        .when(error_count == 0, LOADED)
        .when(row_count > 0, PARTIALLY_LOADED)
    )
    return file_stats.select(
        lit(table_name).alias("table_name"),
        "file_name",
        status.otherwise(LOAD_FAILED).alias("status"),
        when(is_changed, row_count).alias("row_count"),
        when(is_changed, row_count + col("rejected")).alias("row_parsed"),
        when(is_changed, error_count).alias("error_count"),
        coalesce("file.error", "first_reject").alias("first_error_message"),
        "last_load_time",
        "file.modified_at",
        "file.file_id",
        "file.md5",
        "file.replaces",
    )
