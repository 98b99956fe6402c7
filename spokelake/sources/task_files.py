"""Executor-side file I/O. Python tasks have no Hadoop client, so they use PyArrow filesystems.

Paths must be fully qualified (``folders.qualify_path``). They are treated literally, without URL decoding.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import lru_cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

_PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.part")
_BUFFER_BYTES = 1 << 20
_URI_PATTERN = re.compile(r"(\w+:(?://[^/]*)?)(.*)", re.DOTALL)


class StorageError(Exception):
    """A storage I/O failure. Unlike ``OSError``, which decompressors also raise, it never indicates corrupt content."""


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


class _StoredFile(io.RawIOBase):
    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(0, offset + (0, self._position, self._size)[whence])
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors():
            content = (
                self._source.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        self._source.close()
        super().close()


@lru_cache
def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), ""
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    filesystem, base_path = fs.FileSystem.from_uri(
        root.replace("s3a://", "s3://", 1) + "/"
    )
    return filesystem, base_path.rstrip("/")


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for ``path`` and the path within that filesystem."""
    root, uri_path = _URI_PATTERN.fullmatch(path).groups()
    filesystem, base_path = _get_filesystem(root)
    return filesystem, base_path + uri_path


def exists(path: str) -> bool:
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path).is_file


def list_folder(path: str) -> Iterator[tuple[str, int | None, datetime | None]]:
    """Yield the name, size and UTC mtime of each direct child, skipping partial files. Subfolders have only a name."""
    filesystem, fs_path = resolve_path(path)
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        if entry.type == fs.FileType.Directory:
            yield entry.base_name, None, None
        elif entry.is_file and not _PARTIAL_FILE_PATTERN.fullmatch(entry.base_name):
            yield entry.base_name, entry.size, entry.mtime.replace(tzinfo=None)


def open_file(path: str) -> BinaryIO:
    """Open a file as a buffered, seekable binary stream. Storage failures raise ``StorageError``."""
    filesystem, fs_path = resolve_path(path)
    with _wrap_storage_errors():
        return io.BufferedReader(
            _StoredFile(filesystem.open_input_file(fs_path)), _BUFFER_BYTES
        )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose file appears at ``path`` atomically once fully written, making task retries safe."""
    filesystem, fs_path = resolve_path(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
