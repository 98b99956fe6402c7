"""Split a CSV stream into bounded-size blocks that Spark can parse independently.

Only the quoting state and at most one block of text are carried between chunks, so neither an unclosed quote
nor a file without line breaks can exhaust a task's memory.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Generator, Iterator
from itertools import count
from typing import BinaryIO

from spokelake.sources.feeds import CsvFormat

BLOCK_BYTES = 1 << 20
# Pieces are much smaller than blocks because they are stored in Parquet, which is read thousands of rows at a time.
PIECE_CHARACTERS = 1 << 15

# A quote opens a quoted field only at the start of a field; anywhere else it is a literal character.
_UP_TO_QUOTED_LINE_BREAK_PATTERN = re.compile(
    r'(?:[^"]++|(?<![^,\n])"(?:[^"\n]++|"")*+"|(?<=[^,\n])")*+'
)
_RECORD_PATTERN = re.compile(
    r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
)
_FIELD_PATTERN = re.compile(r'"(?:[^"]++|"")*+("[^,\n]*+)?|[^,\n]*+')
_COMPLETE_FIELDS_PATTERN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+,)*+')


class _ChunkedTextReader:
    """Reads a stream as UTF-8 chunks, replacing invalid bytes, stripping the BOM and ending every line with LF."""

    def __init__(self, stream: BinaryIO, chunk_bytes: int) -> None:
        self._chunks = self._decode(stream, chunk_bytes)
        self._returned = ""

    def read(self) -> str:
        """Return the next chunk, which is empty only at EOF."""
        chunk, self._returned = self._returned or next(self._chunks, ""), ""
        return chunk

    def put_back(self, remainder: str) -> None:
        self._returned = remainder

    @staticmethod
    def _decode(stream: BinaryIO, chunk_bytes: int) -> Iterator[str]:
        pending_cr = ""
        last_chunk = ""
        byte_chunks = iter(lambda: stream.read(chunk_bytes), b"")
        for index, decoded in enumerate(
            codecs.iterdecode(byte_chunks, "utf-8", "replace")
        ):
            text = (
                pending_cr + decoded if index else decoded.removeprefix("\ufeff")
            ).replace("\r\n", "\n")
            pending_cr = "\r" if text.endswith("\r") else ""
            if text := text.removesuffix("\r"):
                yield (last_chunk := text)
        if pending_cr or last_chunk[-1:] not in "\n":
            yield pending_cr + "\n"


class _LongRecordScanner:
    """Scans a record across chunks, buffering only enough of each schema field to accept or reject the record."""

    def __init__(self, csv_format: CsvFormat) -> None:
        self._width = len(csv_format.fields)
        self._max_length = csv_format.max_length
        # A longer raw field exceeds max_length even if it is quoted and consists entirely of escaped quotes.
        self._longest_raw = 2 * csv_format.max_length + 2
        self._fields = [""]
        # The shortest prefix that restores the field's parsing state at the end of the previous chunk.
        self._state = ""

    def feed(self, chunk: str) -> int:
        """Scan ``chunk`` and return the index of the record's terminating newline, or ``len(chunk)`` if absent."""
        text = self._state + chunk
        prefix_length = len(self._state)
        start = 0
        while True:
            is_schema_field = len(self._fields) <= self._width
            field_match = _FIELD_PATTERN.match(
                text,
                (
                    start
                    if is_schema_field
                    else _COMPLETE_FIELDS_PATTERN.match(text, start).end()
                ),
            )
            if is_schema_field:
                self._fields[-1] = (
                    self._fields[-1]
                    + text[max(start, prefix_length) : field_match.end()]
                )[: self._longest_raw + 1]
            if not text.startswith(",", field_match.end()):
                self._state = field_match[0][:1] + (field_match[1] or "")[:2]
                return field_match.end() - prefix_length
            self._fields += [""] * is_schema_field
            start = field_match.end() + 1

    def stand_in(self) -> str:
        """Return a short placeholder record with the same schema field values, or the same first oversized field."""
        oversized_value = "x" * (self._max_length + 1)
        return ",".join(
            oversized_value if len(field) > self._longest_raw else field
            for field in self._fields
        )


def _split_into_pieces(
    kind: str, line_no: int, piece_counter: Iterator[int], text: str
) -> Iterator[dict]:
    for start in range(0, len(text), PIECE_CHARACTERS):
        yield {
            "kind": kind,
            "line_no": line_no,
            "piece_no": next(piece_counter),
            "text": text[start : start + PIECE_CHARACTERS],
        }


def _read_leading_line(reader: _ChunkedTextReader, line_no: int) -> Iterator[dict]:
    line, piece_counter = "", count(1)
    while chunk := reader.read():
        part, line_break, remainder = chunk.partition("\n")
        line += part
        reader.put_back(remainder)
        if len(line) >= (1 if line_break else BLOCK_BYTES):
            yield {
                "kind": "lead",
                "line_no": line_no,
                "piece_no": next(piece_counter),
                "text": line,
            }
            line = ""
        if line_break:
            return


def _read_long_record(
    reader: _ChunkedTextReader, prefix: str, line_no: int, csv_format: CsvFormat
) -> Generator[dict, None, int]:
    """Yield the pieces of the record starting with ``prefix``, then its placeholder. Return its line count."""
    scanner = _LongRecordScanner(csv_format)
    piece_counter = count(1)
    line_count = 1
    chunk = prefix
    while (end := scanner.feed(chunk)) == len(chunk) and (next_chunk := reader.read()):
        yield from _split_into_pieces("piece", line_no, piece_counter, chunk)
        line_count = line_count + chunk.count("\n")
        chunk = next_chunk
    yield from _split_into_pieces(
        "piece", line_no, piece_counter, chunk[: min(end, len(chunk) - 1)]
    )
    kind = "record" if end < len(chunk) else "unclosed"
    yield {
        "kind": kind,
        "line_no": line_no,
        "pieces": next(piece_counter) - 1,
        "text": scanner.stand_in(),
    }
    reader.put_back(chunk[end + 1 :])
    return line_count + chunk.count("\n", 0, end)


def _iter_complete_records(text: str) -> Iterator[tuple[str, str]]:
    """Yield runs of single-line records and individual multiline records, stopping at the first incomplete one."""
    start, end = 0, text.rfind("\n") + 1
    while start < end:
        line_start = (
            text.rfind(
                "\n", 0, _UP_TO_QUOTED_LINE_BREAK_PATTERN.match(text, start, end).end()
            )
            + 1
        )
        if line_start > start:
            yield "lines", text[start:line_start]
        if not (record_match := _RECORD_PATTERN.match(text, line_start, end)):
            return
        yield "record", record_match[0]
        start = record_match.end()


def blocks(
    stream: BinaryIO, csv_format: CsvFormat, block_bytes: int = BLOCK_BYTES
) -> Iterator[dict]:
    """Split a CSV stream into rows with a ``kind``, the first physical ``line_no`` and up to two blocks of ``text``.

    * 'lead': a non-empty skipped line, split into rows numbered by ``piece_no`` if it is longer than a block;
    * 'lines': consecutive single-line records;
    * 'record': one record, which may contain line breaks;
    * 'unclosed': a record with an unclosed quote;
    * 'piece': part ``piece_no`` of the raw text of a record longer than a block. The pieces are followed by a short
      placeholder row of kind 'record' or 'unclosed', with the piece count in ``pieces``.
    """
    reader = _ChunkedTextReader(stream, block_bytes)
    for line_no in range(1, csv_format.skip_lines + 1):
        yield from _read_leading_line(reader, line_no)
    line_no = csv_format.skip_lines + 1
    partial_record = ""
    while chunk := reader.read():
        text, offset = partial_record + chunk, 0
        for kind, block in _iter_complete_records(text):
            yield {"kind": kind, "line_no": line_no, "text": block[:-1]}
            line_no = line_no + block.count("\n")
            offset = offset + len(block)
        if len(partial_record := text[offset:]) > block_bytes:
            line_no += yield from _read_long_record(
                reader, partial_record, line_no, csv_format
            )
            partial_record = ""
    if partial_record:
        yield {"kind": "unclosed", "line_no": line_no, "text": partial_record[:-1]}
