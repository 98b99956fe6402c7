"""Tests for Zstandard-compressed WARC archives, using synthetic pages and simulated record corruption."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from spokelake.llm.queries import warc_round_trip
from spokelake.llm.warc import index_records, read_warc, write_warc
from spokelake.llm.warc_format import format_record, read_archive, start_archive
from spokelake.operators.frames import create_local_df
from tests.llm.support import (
    assert_query_matches_sql,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "x:y",
}
RECORD = format_record(HEADERS, b"one\r\n\r\ntwo")


def make_archive(*records):
    buffer = io.BytesIO()
    compressor = start_archive(
        buffer,
        [format_record(HEADERS, generate_prose(n).encode()) for n in range(50)],
        2048,
    )
    return buffer.getvalue(), [compressor.compress(record) for record in records]


def read(*parts, limit=1 << 20):
    return list(read_archive(io.BytesIO(b"".join(parts)), limit))


def test_frames_require_leading_dictionary_compressed_or_uncompressed():
    dictionary_frame, frames = make_archive(RECORD, RECORD)
    raw_dictionary = zstandard.decompress(dictionary_frame[8:])
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    for prefix in (
        dictionary_frame,
        dictionary_frame[:4] + struct.pack("<I", len(raw_dictionary)) + raw_dictionary,
    ):
        first, second = read(prefix, frames[0], skippable_frame, frames[1])
        assert first.payload == second.payload == b"one\r\n\r\ntwo"
        assert (first.offset, first.length) == (len(prefix), len(frames[0]))
    assert all(record.error for record in read(*frames))


@pytest.mark.parametrize(
    ("sound", "broken", "error"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "version"),
        (b"Content-Length: 10", b"Content-Length: 9", "content-length does not match"),
        (b"Content-Length: 10", b"Content-Length: 11", "content-length does not match"),
        (
            b"Content-Length: 10",
            b"Content-Length: -1",
            "content-length is missing or malformed",
        ),
        (b"2024-01-02T", b"yesterday ", "warc-date"),
        (b"WARC-Target-URI:", b"Other:", "warc-target-uri is missing"),
        (b"WARC-Type:", b"WARC Type", "malformed header line"),
        (b"two", b"owt", "warc-block-digest"),
        (b"two\r\n\r\n", b"two\r\n\r\n" + RECORD, "content-length does not match"),
    ],
)
def test_invalid_record_does_not_affect_next_record(sound, broken, error):
    dictionary_frame, frames = make_archive(RECORD.replace(sound, broken), RECORD)
    first, second = read(dictionary_frame, *frames)
    assert error in first.error and first.payload is None and second.error is None


def test_reports_corrupt_truncated_and_oversized_frames():
    dictionary_frame, (frame, oversized_frame) = make_archive(
        RECORD, format_record(HEADERS, bytes(1 << 21))
    )
    bad_checksum_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert [
        bool(record.error)
        for record in read(
            dictionary_frame, bad_checksum_frame, oversized_frame, frame, frame[:-2]
        )
    ] == [1, 1, 0, 1]
    assert [
        bool(record.error) for record in read(dictionary_frame, frame, b"junk", frame)
    ] == [0, 1]
    assert len(read(dictionary_frame[:-3])) == 1 and read(b"") == []


def test_reads_folded_headers_and_frames_without_content_size():
    folded = RECORD.replace(b"WARC-Type", b"Note: a\r\n\tb\r\nwarc-type")
    (record,) = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(folded)
    )
    assert (record.headers["note"], record.headers["warc-type"]) == ("a b", "resource")


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = "é" * 3_000_000
    regular_rows = [
        (n, f"http://a.example/{n}", generate_prose(n)) for n in range(100, 400)
    ]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/ä b\r\nX: y", long_html),
        (4, "u", "WARC/1.1\r\n\r\n"),
    ]
    rows += [
        (5, "u", "copy"),
        (5, "u", "copy"),
        (None, "u", "copy"),
        *((n, "u", "copy") for n in range(1000, 1200)),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, PAGES_SCHEMA, rows + regular_rows)
    ).coalesce(2)
    archives_df = write_warc(
        pages_df,
        str(tmp_path / "warc"),
        datetime(2024, 1, 2, tzinfo=UTC),
        file_bytes=100_000,
    )
    records_df = read_warc(archives_df)
    responses = records_df.filter("record_type = 'response'").collect()
    expected = [
        (1, "about:blank", ""),
        (3, "http://a.example/%C3%A4%20b%0D%0AX:%20y", long_html),
        *rows[3:6],
        *regular_rows,
    ]
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in responses)
        == expected
    )
    assert {row.headers["warc-date"] for row in responses} == {"2024-01-02T00:00:00Z"}
    revisits_df = (
        index_records(records_df)
        .filter("record_type = 'revisit'")
        .select("page_id", "refers_to", "payload_bytes")
    )
    assert_same_rows(
        revisits_df, [(2, 1, 0), (None, 5, 4), *((n, 5, 4) for n in range(1000, 1200))]
    )
    assert (
        sum(
            path.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
            for path in Path(tmp_path).rglob("*.warc.zst")
        )
        > 2
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_local_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    records_df = read_warc(
        write_warc(pages_df, str(tmp_path / "warc"), min_revisit_bytes=3)
    )
    assert_same_rows(
        records_df.filter("record_type = 'revisit'").select("page_id"), [(4,)]
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert index_records(
        read_warc(
            write_warc(create_local_df(spark, PAGES_SCHEMA), str(tmp_path / "warc"))
        )
    ).isEmpty()


def test_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "page_id + 10000", "url", "if(page_id % 5 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_query_matches_sql(spark, warc_round_trip, str(tmp_path))


def test_round_trip_runs_on_cluster_with_shared_mount(cluster, tmp_path):
    pages_df = create_local_df(
        cluster, PAGES_SCHEMA, [(1, "u", "copy"), (2, "u", None), (3, "u", "copy")]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (1, 4, "response", None),
        (2, 0, "response", None),
        (3, 4, "revisit", 1),
    ]
    assert_same_rows(
        warc_round_trip(cluster, str(tmp_path)).drop("payload_digest"), expected
    )
