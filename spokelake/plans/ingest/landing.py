"""Convert the monthly Jersey City zip archives to gzip CSV files in the landing stage."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, max_by, regexp_extract, struct, when

from spokelake.functions.calendar import month_labels
from spokelake.functions.names import base_name, folder_name
from spokelake.period import FIRST_MONTH, LAST_MONTH
from spokelake.session import materialize
from spokelake.sources import archives, folders, stages, task_files
from spokelake.sources.feeds import TRIPS_JC
from spokelake.sources.lake import Lake
from spokelake.sources.tables import read_table

ARCHIVE_STAGE = "trips"
# The publisher uses two naming conventions; if a month has both, .csv.zip takes precedence.
_ARCHIVE_NAME = r"\AJC-([0-9]{6})-bikeshare-tripdata(?:\.csv)?\.zip\z"


def resolve_archives(
    uploads: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return one row per archive stage folder and month, with the archive name and upload key (null if missing)."""
    files = stages.get_latest_upload_keys(
        uploads.filter(col("stage") == ARCHIVE_STAGE)
    ).withColumns({"folder": folder_name("path"), "archive": base_name("path")})
    priority = struct(col("archive").endswith(".csv.zip"), "path")
    selected_archives = (
        files.groupBy(
            "folder", regexp_extract("archive", _ARCHIVE_NAME, 1).alias("yyyymm")
        )
        .agg(max_by(struct("archive", *stages.UPLOAD_KEY), priority).alias("chosen"))
        .select("folder", "yyyymm", "chosen.*")
    )
    expected = (
        files.select("folder")
        .distinct()
        .withColumn("yyyymm", explode(month_labels(first_month, last_month)))
    )
    return expected.join(selected_archives, ["folder", "yyyymm"], "left")


def _landed_path(folder: str, member: str) -> str:
    """Return ``<folder>/<entry base name>.gz``, escaping ``..`` segments to prevent path traversal."""
    parts = ("%2E%2E" if part == ".." else part for part in folder.split("/") if part)
    return "/".join([*parts, f"{member.rpartition('/')[2]}.gz"])


def land(
    lake: Lake, uploads: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Write the first CSV entry of each monthly archive to the landing stage and return each month's status.

    A month is 'missing' if it has no archive and 'failed' if its archive is corrupt or has no CSV entry; neither
    blocks other months. If several months map to the same target path, the latest month takes precedence. A target
    with a matching checksum is not rewritten, so incremental loads do not treat it as new. Other targets are
    replaced atomically, so task retries are idempotent.
    """
    stage_dir = folders.resolve_shared_path(
        lake.spark, lake.path("stages", TRIPS_JC.stage)
    )

    def inspect_archive(file: dict) -> Iterator[dict]:
        if entry := archives.inspect_first_csv(file, "zip"):
            target = f"{stage_dir}/{_landed_path(file['folder'], entry['member'])}"
            existing = task_files.exists(target) and archives.inspect_first_csv(
                {"location": target}, "gzip"
            )
            yield {
                **entry,
                "target": target,
                "is_landed": bool(existing) and existing["csv_md5"] == entry["csv_md5"],
            }

    def write_gzip(file: dict) -> Iterator[dict]:
        with task_files.create_file(file["target"]) as stream:
            archives.repack_first_csv(file, stream)
        yield {"written": True}

    months = materialize(resolve_archives(uploads, first_month, last_month), "months")
    zip_uploads = uploads.filter(
        (col("stage") == ARCHIVE_STAGE) & base_name("path").rlike(_ARCHIVE_NAME)
    )
    selected_archives = stages.repartition_files(
        zip_uploads.join(months.drop("archive"), stages.UPLOAD_KEY)
    )
    entry_schema = "member string, csv_bytes bigint, csv_md5 string, target string, is_landed boolean"
    entries = materialize(
        archives.map_files(selected_archives, inspect_archive, entry_schema), "entries"
    )
    pending_writes = (
        entries.groupBy("target")
        .agg(max_by(struct(*stages.UPLOAD_KEY, "is_landed"), "yyyymm").alias("latest"))
        .select("target", "latest.*")
        .filter(~col("is_landed"))
    )
    archives.map_files(
        stages.with_content(pending_writes, zip_uploads), write_gzip, "written boolean"
    ).count()
    status = (
        when(col("archive").isNull(), "missing")
        .when(col("member").isNull(), "failed")
        .otherwise("landed")
    )
    return months.join(
        entries.drop(*stages.UPLOAD_KEY), ["folder", "yyyymm"], "left"
    ).select(
        "folder",
        "yyyymm",
        status.alias("status"),
        "archive",
        "member",
        "csv_bytes",
        "csv_md5",
    )


def land_jc_months(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Land the Jersey City archives for the given months in the landing stage and return each month's status."""
    return land(
        Lake.at(spark, lake_dir),
        read_table(spark, data_dir, "stage_files"),
        first_month,
        last_month,
    )


def resolve_month_files(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Return the archive that would be selected for each folder and month, without opening any files."""
    months = resolve_archives(
        read_table(spark, data_dir, "stage_files"), first_month, last_month
    )
    return months.select("folder", "yyyymm", "archive", "modified_at")
