"""Read zip and gzip files on executors. Decompression and block splitting are the only load steps run in Python.

Spark has no zip reader, and its CSV reader can neither skip multiple lines nor report line numbers. Each task
therefore decompresses a file as a stream and splits the text into blocks, which Spark repartitions and parses.

Each input row holds either a file's bytes in ``content`` or the ``location`` of a stored file of any size.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import lzma
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import takewhile
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokelake.session import materialize, ship_package, choose_task_count
from spokelake.sources.csv_blocks import BLOCK_BYTES, blocks
from spokelake.sources.feeds import CsvFormat, Compression
from spokelake.sources.task_files import open_file

_BATCH_ROWS = 4096
_BATCH_CHARACTERS = 4 << 20
# Each entry's blocks are shuffled together in segments of this size to avoid small output files.
_SEGMENT_CHARACTERS = 16 << 20
_BLOCKS_SCHEMA = (
    "kind string, entry_no int, member string, line_no bigint, piece_no bigint, pieces bigint, stretch bigint, "
    "text string, error string"
)

# Exceptions the standard library raises for truncated, corrupt, encrypted or wrong-format content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Entry(NamedTuple):
    """A zip entry, numbered from 1, or the single unnamed entry of a gzip file."""

    entry_no: int
    member: str | None
    stream: BinaryIO

    @property
    def holds_csv(self) -> bool:
        return self.member is None or is_csv(self.member)


def map_files(
    files_df: DataFrame, reader: Callable[[dict], Iterable[dict]], reader_schema: str
) -> DataFrame:
    """Flat-map ``reader`` over the file rows, dropping ``content`` and appending the ``reader_schema`` columns."""
    ship_package(files_df.sparkSession)
    schema = StructType(
        [*files_df.drop("content").schema, *StructType.fromDDL(reader_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, char_count = [], 0
        for batch in batches:
            for index in range(batch.num_rows):
                (file,) = batch.slice(index, 1).to_pylist()
                for row in reader(file):
                    rows.append({**file, "content": None, **row})
                    char_count += len(row.get("text", ""))
                    if len(rows) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, char_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(map_batches, schema)


def is_csv(member: str) -> bool:
    """Return whether a zip entry is a CSV file, as opposed to notes or a macOS resource fork."""
    return member.lower().endswith(".csv") and not member.startswith("__MACOSX")


def compute_md5(stream: BinaryIO) -> str:
    return hashlib.file_digest(
        stream, lambda: hashlib.md5(usedforsecurity=False)
    ).hexdigest()


def _open(file: dict) -> BinaryIO:
    return (
        open_file(file["location"])
        if "location" in file
        else io.BytesIO(file["content"])
    )


def _iter_entries(file: dict, compression: Compression) -> Iterator[Entry]:
    """Yield all entries of the file, or only entry number ``only_entry`` if the row sets it."""
    with _open(file) as source:
        if not source.read(1):
            raise EOFError("it is empty")
        source.seek(0)
        if compression == "gzip":
            yield Entry(1, None, gzip.GzipFile(fileobj=source, mode="rb"))
            return
        archive = zipfile.ZipFile(source)
        for entry_no, entry in enumerate(archive.infolist(), start=1):
            if file.get("only_entry") in (None, entry_no):
                yield Entry(entry_no, entry.filename, archive.open(entry))


def _iter_csv_entries(file: dict, compression: Compression) -> Iterator[Entry]:
    return (entry for entry in _iter_entries(file, compression) if entry.holds_csv)


def _skip_to_end(stream: BinaryIO) -> int:
    while stream.read(BLOCK_BYTES):
        pass
    return stream.tell()


def _find_corruption_error(file: dict, compression: Compression) -> str | None:
    """Return an error message if the file cannot be fully decompressed, otherwise None."""
    try:
        for entry in _iter_entries(file, compression):
            _skip_to_end(entry.stream)
    except _CORRUPTION_ERRORS as error:
        return f"unreadable {compression} file: {error}"
    return None


def _find_read_error(file: dict, compression: Compression) -> str | None:
    """Return an error message if the file is corrupt or has no CSV entry, otherwise None."""
    if error := _find_corruption_error(file, compression):
        return error
    return (
        None
        if any(_iter_csv_entries(file | {"only_entry": None}, compression))
        else "no CSV entry in the archive"
    )


def _validate_entries(
    files_df: DataFrame, compression: Compression, n_partitions: int
) -> DataFrame:
    """Validate the entries of stored files in parallel.

    Returns one row per entry, with its number in ``only_entry`` and any file-level error in ``fault``.
    """

    def explode_entries(file: dict) -> Iterator[dict]:
        try:
            entry_count = (
                sum(1 for _ in _iter_entries(file, compression))
                if file["location"]
                else 0
            )
        except _CORRUPTION_ERRORS:
            entry_count = 0
        yield from (
            {"only_entry": entry_no} for entry_no in range(1, entry_count + 1) or [None]
        )

    def validate_entry(file: dict) -> Iterator[dict]:
        yield {"fault": file["location"] and _find_read_error(file, compression)}

    entries_df = map_files(files_df, explode_entries, "only_entry int").repartition(
        n_partitions, "file_name", "only_entry"
    )
    entries_df = materialize(
        map_files(entries_df, validate_entry, "fault string"), "entries"
    )
    errors_df = entries_df.groupBy("file_name").agg(F.min("fault").alias("fault"))
    return (
        entries_df.drop("fault")
        .join(errors_df, "file_name")
        .repartition(n_partitions, "file_name", "only_entry")
    )


def read_text_blocks(
    files_df: DataFrame,
    csv_format: CsvFormat,
    block_bytes: int = BLOCK_BYTES,
    n_files: int = 0,
) -> DataFrame:
    """Split each CSV entry into ``csv_blocks.blocks`` rows, tagged with ``entry_no`` and ``member``.

    Also emits one row of kind 'entry' per CSV entry and one of kind 'file' per ``file_name``, with ``error`` set if
    the file is unreadable. A null content or location produces only the 'file' row. Each file is decompressed twice,
    once to validate and once to split it, so corrupt files never emit partial data. Stored files are parallelized
    by entry. ``stretch`` numbers the segments: runs of consecutive blocks of roughly equal total size.
    ``n_files`` is an optional hint for the task count.
    """

    def read_blocks(file: dict) -> Iterator[dict]:
        has_input = file.get("content", file.get("location")) is not None
        error = (
            file["fault"]
            if "fault" in file
            else _find_read_error(file, csv_format.packing) if has_input else None
        )
        if has_input and not error:
            for entry in _iter_csv_entries(file, csv_format.packing):
                entry_metadata = {"entry_no": entry.entry_no, "member": entry.member}
                char_offset = 0
                yield {"kind": "entry", **entry_metadata}
                for block in blocks(entry.stream, csv_format, block_bytes):
                    yield {
                        **entry_metadata,
                        **block,
                        "stretch": char_offset // _SEGMENT_CHARACTERS,
                    }
                    char_offset += len(block["text"])
        if file.get("only_entry") in (None, 1):
            yield {"kind": "file", "error": error}

    if "location" in files_df.columns:
        files_df = _validate_entries(
            files_df,
            csv_format.packing,
            choose_task_count(files_df.sparkSession, n_files),
        )
    return map_files(files_df, read_blocks, _BLOCKS_SCHEMA).drop(
        "location", "only_entry", "fault"
    )


def read_leading_lines(
    files_df: DataFrame, get_csv_format: Callable[[dict], CsvFormat]
) -> DataFrame:
    """Return the non-empty skipped lines of each CSV entry, ignoring unreadable files.

    ``beginning`` holds the start of each line, truncated to the format's ``max_length``.
    """

    def read_lines(file: dict) -> Iterator[dict]:
        csv_format = get_csv_format(file)
        if _find_corruption_error(file, csv_format.packing):
            return
        for entry in _iter_csv_entries(file, csv_format.packing):
            for block in takewhile(
                lambda block: block["kind"] == "lead", blocks(entry.stream, csv_format)
            ):
                if block["piece_no"] == 1:
                    line_prefix = block["text"][: csv_format.max_length]
                yield {"member": entry.member, "beginning": line_prefix, **block}

    return map_files(
        files_df,
        read_lines,
        "member string, line_no int, beginning string, text string",
    )


def list_zip_entries(files_df: DataFrame) -> DataFrame:
    """Return one row per zip entry, or a single row with ``position`` 0 for an unreadable or empty archive."""

    def list_entries(file: dict) -> Iterator[dict]:
        try:
            entries = [
                (entry, _skip_to_end(entry.stream))
                for entry in _iter_entries(file, "zip")
            ]
        except _CORRUPTION_ERRORS:
            entries = []
        first_csv = next((entry for entry, _ in entries if entry.holds_csv), None)
        for entry, size in entries:
            flags = {"is_csv": entry.holds_csv, "is_first": entry is first_csv}
            yield {
                "position": entry.entry_no,
                "member": entry.member,
                "bytes": size,
                **flags,
            }
        if not entries:
            yield {"position": 0, "is_csv": False, "is_first": False}

    return map_files(
        files_df,
        list_entries,
        "position int, member string, bytes bigint, is_csv boolean, is_first boolean",
    )


def inspect_first_csv(file: dict, compression: Compression) -> dict | None:
    """Validate the file and return the name, size and MD5 of its first CSV entry.

    Returns None if the file is corrupt or has no CSV entry.
    """
    metadata = None
    try:
        for entry in _iter_entries(file, compression):
            if entry.holds_csv and not metadata:
                metadata = {
                    "member": entry.member,
                    "csv_md5": compute_md5(entry.stream),
                    "csv_bytes": entry.stream.tell(),
                }
            _skip_to_end(entry.stream)
    except _CORRUPTION_ERRORS:
        return None
    return metadata


def repack_first_csv(file: dict, target: BinaryIO) -> None:
    """Write a zip's first CSV entry as gzip, omitting the file name and timestamp so the output is deterministic."""
    with closing(_iter_csv_entries(file, "zip")) as entries:
        with gzip.GzipFile(
            filename="", mode="wb", compresslevel=3, fileobj=target, mtime=0
        ) as gzip_file:
            shutil.copyfileobj(next(entries).stream, gzip_file, BLOCK_BYTES)
