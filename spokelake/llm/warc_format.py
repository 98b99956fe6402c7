"""WARC 1.1 records in Zstandard files: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

_FRAME_MAGIC = zstandard.FRAME_HEADER
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_MAX_DICTIONARY_BYTES = 8 << 20
_RLE_BLOCK_TYPE = 1

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
# Headers required on every record, with their value patterns, followed by those required for specific record types.
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_CHECKED_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class WarcFormatError(ValueError):
    """Raised when a Zstandard frame or WARC record is invalid."""


class Record(NamedTuple):
    """Parse result for the frame at ``offset``: ``headers`` with lowercase names and ``payload``, or an ``error``."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def digest_field(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and adding the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest_field(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def start_archive(
    target: BinaryIO, samples: Sequence[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressor:
    """Train and write a dictionary if there are enough ``samples``, then return the record compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=512, d=8, f=16, steps=1
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    target.write(_DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_archive(source: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record. Frame boundaries are found without decompressing, so a corrupt frame loses only one record.

    If a frame boundary cannot be found or the dictionary is corrupt, a final error record covers the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic := source.read(len(_FRAME_MAGIC)):
        offset = source.tell() - len(magic)
        try:
            if _SKIPPABLE_MAGIC.fullmatch(magic):
                content = _read_skippable_frame(source)
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _make_decompressor(content)
                continue
            frame = _read_frame(source, magic, max_record_bytes)
        except (WarcFormatError, zstandard.ZstdError) as exc:
            yield Record(
                offset,
                source.seek(0, 2) - offset,
                error=f"rest of the file is unreadable: {exc}",
            )
            return
        try:
            yield Record(
                offset,
                source.tell() - offset,
                *parse_record(_decode(frame, decompressor, max_record_bytes)),
            )
        except (WarcFormatError, zstandard.ZstdError) as exc:
            yield Record(offset, source.tell() - offset, error=str(exc))


def _read_exactly(source: BinaryIO, size: int) -> bytes:
    if len(content := source.read(size)) < size:
        raise WarcFormatError("frame is cut off")
    return content


def _read_skippable_frame(source: BinaryIO) -> bytes:
    (size,) = struct.unpack("<I", _read_exactly(source, 4))
    if size > _MAX_DICTIONARY_BYTES:
        raise WarcFormatError("skippable frame is too long")
    return _read_exactly(source, size)


def _make_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(_FRAME_MAGIC):
        content = _decode(content, zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(source: BinaryIO, magic: bytes, max_bytes: int) -> bytearray | None:
    """Read to the end of a frame using its block sizes. Return None if it exceeds twice ``max_bytes``."""
    if magic != _FRAME_MAGIC:
        raise WarcFormatError("no Zstandard frame")
    frame = bytearray(magic + _read_exactly(source, 1))
    has_checksum = frame[-1] >> 2 & 1
    frame += _read_exactly(source, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        fields = int.from_bytes(header := _read_exactly(source, 3), "little")
        is_last = fields & 1
        block_type = fields >> 1 & 3
        size = fields >> 3
        block = header + _read_exactly(
            source,
            (1 if block_type == _RLE_BLOCK_TYPE else size) + 4 * has_checksum * is_last,
        )
        if len(frame) <= 2 * max_bytes:
            frame += block
    return frame if len(frame) <= 2 * max_bytes else None


def _decode(
    frame: bytes | None, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if frame is None or zstandard.frame_content_size(frame) > max_bytes:
        raise WarcFormatError(f"frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers and payload (the block without any HTTP header). Raise ``WarcFormatError`` if invalid."""
    header_bytes, blank_line, rest = record.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes.decode("utf-8", "replace"))
    block = rest[: int(headers["content-length"])]
    if not blank_line or rest[len(block) :] != _BLANK_LINE:
        raise WarcFormatError("content-length does not match the record")
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise WarcFormatError("no WARC version line")
    fields = [_FIELD.fullmatch(line) for line in lines]
    if not all(fields):
        raise WarcFormatError("malformed header line")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise WarcFormatError(f"{name} is missing or malformed")
    for name in _REQUIRED_HEADERS_BY_TYPE.get(headers["warc-type"], ()):
        if not headers.get(name):
            raise WarcFormatError(f"{name} is missing")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _CHECKED_DIGESTS:
        actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise WarcFormatError(f"{name} does not match")
