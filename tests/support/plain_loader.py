"""The rules of a load, carried out one character at a time on one machine."""

from __future__ import annotations

import gzip
import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple


class FeedRules(NamedTuple):
    stage: str
    pattern: str
    skipped_lines: int
    width: int


FEED_RULES = {
    "trips_ny": FeedRules("trips", r"202[4-9][0-9]{2}-bikeshare-tripdata\.zip", 3, 13),
    "trips_jc": FeedRules(
        "landing", r".*JC-202[4-9][0-9]{2}-bikeshare-tripdata\.csv\.gz", 1, 13
    ),
    "weather_year": FeedRules("weather_year", r".*202[4-6]\.csv\.gz", 1, 8),
    "weather_station": FeedRules("weather_station", r".*\.csv\.gz", 1, 8),
}
REFRESHED_TABLES = ("trips_ny", "trips_jc", "weather_year")


@dataclass
class ParsedFile:
    """A file's accepted records, and the member, line, reason and field of its rejected ones."""

    has_csv: bool
    accepted: list[tuple] = field(default_factory=list)
    rejected: list[tuple] = field(default_factory=list)


def get_file_name(path: str) -> str:
    return path.rpartition("/")[2]


def get_latest_uploads(
    uploads: Iterable[dict], stage: str, up_to: datetime = datetime.max
) -> dict[str, dict]:
    in_order = sorted(uploads, key=lambda file: (file["modified_at"], file["file_id"]))
    return {
        file["path"]: file
        for file in in_order
        if file["stage"] == stage and file["modified_at"] <= up_to
    }


def get_feed_uploads(
    uploads: Iterable[dict], table: str, up_to: datetime = datetime.max
) -> dict[str, dict]:
    current = get_latest_uploads(uploads, FEED_RULES[table].stage, up_to)
    return {
        path: file
        for path, file in current.items()
        if re.fullmatch(FEED_RULES[table].pattern, get_file_name(path))
    }


def decompress_entries(file: dict) -> list[tuple[str | None, bytes]]:
    """Name and bytes of each entry of a zip, or the nameless bytes of a gzip file; nothing if it is unreadable."""
    try:
        if file["stage"] != "trips":
            return [(None, gzip.decompress(file["content"]))] if file["content"] else []
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except (OSError, EOFError, zipfile.BadZipFile, zlib.error):
        return []


def holds_csv(member: str | None) -> bool:
    return member is None or (
        member[-4:].lower() == ".csv" and member[:8] != "__MACOSX"
    )


def physical_lines(data: bytes) -> list[str]:
    return re.split("\r?\n", data.decode("utf-8-sig", "replace"))


def records(text: str, line_no: int) -> Iterator[tuple[int, list[str] | None]]:
    """The first line and the fields of each record; None in place of the fields if a quote stays open."""
    fields = [""]
    state = "new record"
    first_line = line_no
    for character in text + "\n":
        line_no += character == "\n"
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "new field"
        elif character == "\n":
            if state != "new record":
                yield first_line, fields
            fields = [""]
            state = "new record"
            first_line = line_no
        else:
            fields[-1] += character
            state = "plain"
    if state == "quoted":
        yield first_line, None


def parse(file: dict, table: str) -> ParsedFile:
    _, _, skipped, width = FEED_RULES[table]
    texts = [
        (member, data) for member, data in decompress_entries(file) if holds_csv(member)
    ]
    parsed = ParsedFile(has_csv=bool(texts))
    for member, data in texts:
        for line_no, fields in records(
            "\n".join(physical_lines(data)[skipped:]), skipped + 1
        ):
            if fields is None:
                parsed.rejected.append((member, line_no, "unclosed_quote", None))
            elif too_long := [
                number
                for number, text in enumerate(fields[:width], start=1)
                if len(text) > 256
            ]:
                parsed.rejected.append((member, line_no, "too_long", too_long[0]))
            else:
                padded = (fields + [""] * width)[:width]
                parsed.accepted.append(
                    tuple(
                        None if text in ("", "NULL", "\\N") else text for text in padded
                    )
                )
    return parsed


def parse_feed(
    uploads: Iterable[dict], table: str, up_to: datetime = datetime.max
) -> dict[str, ParsedFile]:
    return {
        path: parse(file, table)
        for path, file in get_feed_uploads(uploads, table, up_to).items()
    }
