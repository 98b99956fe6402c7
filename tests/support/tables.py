"""Helpers for building, writing and querying small input tables."""

from __future__ import annotations

import gzip
import io
import itertools
import os
import uuid
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokelake.operators.frames import create_local_df
from spokelake.schemas import TABLE_SCHEMAS
from spokelake.specification import with_definitions

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FILES_PER_APPEND = 3
_file_ids = itertools.count(1)


def append_rows(folder: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to a table, split across several Parquet files so that Spark reads them in multiple tasks."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(","))
    )
    rows = list(rows)
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    for file_idx in range(min(len(rows), _FILES_PER_APPEND) or 1):
        pq.write_table(
            pa.Table.from_pylist(rows[file_idx::_FILES_PER_APPEND], schema),
            path / f"{uuid.uuid4()}.parquet",
        )


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_rows(folder, table, rows_by_table.get(table, ()))
    return str(folder)


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_definitions(query)).to_pylist()
    ]


def trip(ride_id: str | None = "A", **overrides: object) -> dict:
    """Build a valid raw trip row and apply the given column overrides."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": "2024-05-01 08:00:00",
        "ended_at": "2024-05-01 08:10:00",
        "start_station_name": "First St",
        "start_station_id": "1",
        "end_station_name": "Second St",
        "end_station_id": "2",
        "start_lat": "40.70",
        "start_lng": "-74.00",
        "end_lat": "40.71",
        "end_lng": "-74.01",
        "member_casual": "member",
        "source_file": "202405-bikeshare-tripdata.zip",
        "load_ts": datetime(2024, 6, 9, 3),
        **overrides,
    }


def make_upload(
    stage: str, path: str, content: bytes, modified_at: datetime = datetime(2024, 6, 1)
) -> dict:
    """Build an upload record with a monotonically increasing file id."""
    return {
        "file_id": next(_file_ids),
        "stage": stage,
        "path": path,
        "modified_at": modified_at,
        "content": content,
    }


def make_uploads_df(*uploads: dict) -> DataFrame:
    return create_local_df(
        SparkSession.active(),
        TABLE_SCHEMAS["stage_files"],
        (upload.values() for upload in uploads),
    )


def write_upload_files(folder: Path, *uploads: dict) -> None:
    """Write each upload to ``<folder>/<stage>/<path>`` and set its modification time."""
    for upload in uploads:
        path = folder / upload["stage"] / upload["path"]
        mtime = upload["modified_at"].replace(tzinfo=UTC).timestamp()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(upload["content"])
        os.utime(path, (mtime, mtime))


def make_gzip(content: str | bytes) -> bytes:
    return gzip.compress(
        content.encode() if isinstance(content, str) else content, mtime=0
    )


def make_zip(*entries: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_ny_upload(
    month: str, *records: str, at: datetime = datetime(2024, 6, 1), folder: str = "a"
) -> dict:
    text = "\n".join(("# note", "", "ride_id,rideable_type", *records))
    return make_upload(
        "trips",
        f"{folder}/{month}-bikeshare-tripdata.zip",
        make_zip(("trips.csv", text)),
        at,
    )


def make_jc_upload(
    month: str, *records: str, at: datetime = datetime(2024, 6, 1), folder: str = "a"
) -> dict:
    text = "\n".join(("ride_id,rideable_type", *records))
    return make_upload(
        "landing", f"{folder}/JC-{month}-bikeshare-tripdata.csv.gz", make_gzip(text), at
    )


def make_weather_upload(
    year: int, *records: str, at: datetime = datetime(2024, 6, 1)
) -> dict:
    return make_upload(
        "weather_year",
        f"a/{year}.csv.gz",
        make_gzip("\n".join(("ID,DATE", *records))),
        at,
    )
