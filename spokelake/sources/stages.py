"""Stages: staging locations for files to be loaded.

Stages are read as *uploads*: rows of ``file_id``, ``stage``, ``path`` and ``modified_at``, with either the bytes inline
as ``content`` or, for files in storage, their ``location`` and ``size``. A file is identified by its stage and path. Its
uploads are its versions, ordered by ``modified_at`` and then ``file_id``. Files are always selected by their metadata
columns before any content is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    dayname,
    dayofmonth,
    format_string,
    hour,
    isnull,
    lit,
    md5,
    minute,
    monthname,
    octet_length,
    second,
    struct,
    year,
)

from spokelake.operators.frames import create_local_df, union_by_name
from spokelake.session import materialize_with_metrics, choose_task_count
from spokelake.sources import archives, folders, task_files

UPLOAD_KEY = ["stage", "path", "modified_at", "file_id"]
FOLDERS_PER_TASK = 64


def version() -> Column:
    """Return the sort key that orders the uploads of a file."""
    return struct("modified_at", "file_id")


def get_bytes_column_name(uploads: DataFrame) -> str:
    """Return the name of the column that holds or points to each upload's bytes."""
    return "location" if "location" in uploads.columns else "content"


def get_latest_upload_keys(uploads: DataFrame) -> DataFrame:
    """Return the key of each file's latest upload without reading any content."""
    return (
        uploads.groupBy("stage", "path")
        .agg(F.max(version()).alias("last"))
        .select("stage", "path", "last.*")
    )


def repartition_files(uploads: DataFrame, n_files: int = 0) -> DataFrame:
    """Repartition uploads that have a ``location`` by file count, since row size does not reflect their processing cost."""
    has_location = "location" in uploads.columns
    return (
        uploads.repartition(
            choose_task_count(uploads.sparkSession, n_files), "location"
        )
        if has_location
        else uploads
    )


def with_content(selected_uploads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join ``content`` or ``location`` onto the selected uploads.

    The selection is materialized first so that Spark knows its size and can broadcast it when it is small
    enough, which avoids shuffling the file content.
    """
    selected_uploads, metrics = materialize_with_metrics(
        selected_uploads, "chosen-files", files=count("*")
    )
    return repartition_files(
        uploads.join(selected_uploads, UPLOAD_KEY), metrics["files"]
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file."""
    return with_content(get_latest_upload_keys(uploads), uploads)


def with_checksums(uploads: DataFrame, n_files: int = 0) -> DataFrame:
    """Return the uploads with the ``size`` and ``md5`` of their content."""
    if "location" not in uploads.columns:
        return uploads.withColumns(
            {"size": octet_length("content").cast("bigint"), "md5": md5("content")}
        )

    def compute_checksum(file: dict) -> Iterator[dict]:
        with task_files.open_file(file["location"]) as stream:
            yield {"md5": archives.compute_md5(stream)}

    return archives.map_files(
        repartition_files(uploads, n_files), compute_checksum, "md5 string"
    )


def read_folders(
    spark: SparkSession,
    folder_by_stage: Mapping[str, str],
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively list the files in folders or buckets as uploads, with paths relative to each stage's folder.

    A folder holds one version of each file, so ``file_id`` is always 0. ``modified_at`` is in UTC. Empty files and
    names that start with a dot or an underscore are included; only this library's partially written files are
    skipped. No file is opened. Each task lists up to ``folders_per_task`` folders of a subtree and defers any
    remaining folders it has discovered to the next round of tasks.
    """

    def list_subtree(subtree: dict) -> Iterator[dict]:
        pending_folders = [subtree["folder"]]
        for _ in range(folders_per_task):
            folder = pending_folders.pop()
            for name, size, modified_at in task_files.list_folder(
                f"{subtree['root']}/{folder}"
            ):
                if size is None:
                    pending_folders.append(f"{folder}{name}/")
                else:
                    yield {
                        "path": folder + name,
                        "size": size,
                        "modified_at": modified_at,
                    }
            if not pending_folders:
                break
        yield from ({"path": folder} for folder in pending_folders)

    roots = [
        (stage, folders.qualify_path(spark, folder).rstrip("/"), "")
        for stage, folder in folder_by_stage.items()
    ]
    subtrees = create_local_df(spark, "stage string, root string, folder string", roots)
    listings, is_folder = [], isnull("size")
    while True:
        entries = archives.map_files(
            subtrees,
            list_subtree,
            "path string, size bigint, modified_at timestamp_ntz",
        )
        entries, metrics = materialize_with_metrics(
            entries, "listing", folders=count_if(is_folder)
        )
        listings.append(entries.filter(~is_folder))
        if not metrics["folders"]:
            break
        subtrees = entries.filter(is_folder).select(
            "stage", "root", col("path").alias("folder")
        )
        subtrees = subtrees.repartition(
            choose_task_count(spark, metrics["folders"]), "stage", "folder"
        )
    location = concat_ws("/", "root", "path").alias("location")
    return union_by_name(listings).select(
        lit(0).cast("bigint").alias("file_id"),
        "stage",
        "path",
        "modified_at",
        location,
        "size",
    )


def as_bucket_listing(files: DataFrame) -> DataFrame:
    """Convert ``read_folders`` output to the ``bucket_listing`` schema. No file is opened, so checksums are null."""
    return files.select(
        col("location").alias("name_stage"),
        col("size").cast("string"),
        lit(None).cast("string").alias("md5_"),
        _format_http_date("modified_at").alias("last_modify"),
        col("stage").alias("listed_stage"),
    )


def _format_http_date(timestamp_col: str) -> Column:
    """Format as ``Sun, 5 Apr 2026 03:00:00 GMT``. ``date_format`` would shift times in the session time zone's DST gap."""
    extractors = (dayname, dayofmonth, monthname, year, hour, minute, second)
    return format_string(
        "%s, %d %s %d %02d:%02d:%02d GMT",
        *(extract(timestamp_col) for extract in extractors),
    )
