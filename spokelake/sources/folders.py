"""Hadoop FileSystem helpers that work on any storage configured for the session."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# The marker file Spark creates when a write commits, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_temporary_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_paths.add(path)


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a temporary directory early. It must have been created by ``make_temporary`` in this application."""
    if path not in _temporary_paths:
        raise ValueError(f"{path} is not a temporary folder of this application")
    _temporary_paths.remove(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def parse_partition_number(path: str, key: str) -> int:
    """Return N from the last ``key=N`` segment of the path."""
    return int(re.findall(rf"/{key}=(\d+)", path)[-1])


def get_max_partition_number(
    spark: SparkSession, parent: str, key: str, marker: str = ""
) -> int:
    """Return the highest N for which ``parent/key=N/marker`` exists, or 0 if there is none."""
    return max(
        (
            parse_partition_number(path, key)
            for path in glob_paths(spark, f"{parent}/{key}=[0-9]*/{marker}")
        ),
        default=0,
    )


def get_next_partition_path(spark: SparkSession, parent: str, key: str) -> str:
    """Return ``parent/key=N``, where N is one more than the highest existing partition number."""
    return f"{parent}/{key}={get_max_partition_number(spark, parent, key) + 1}"


def _is_declared_shared(spark: SparkSession, path: str) -> bool:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    is_in_checkpoint_dir = bool(
        checkpoint_dir
    ) and f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, checkpoint_dir).rstrip('/')}/"
    )
    return is_in_checkpoint_dir or path.startswith("file:")


def resolve_shared_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of a directory that tasks will write to.

    On a cluster, a path that implicitly resolves to the local file system is rejected, since each executor would
    write to its own disk. A shared mount needs an explicit ``file:/...`` URI unless the path is under
    ``spark.checkpoint.dir``, which is treated as shared with or without a scheme.
    """
    qualified_path = qualify_path(spark, path)
    is_cluster = not spark.sparkContext.master.startswith("local")
    if (
        is_cluster
        and qualified_path.startswith("file:")
        and not _is_declared_shared(spark, path)
    ):
        raise ValueError(
            f"{path} is on a local disk. Name shared storage, or write {qualified_path} if every executor mounts it."
        )
    return qualified_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, matching how Spark reports the files under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
