"""Tests for parsing the CSV dialect. The corrupted text in this module is synthetic."""

import io
import tracemalloc
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokelake.operators.frames import create_local_df
from spokelake.sources.csv_blocks import blocks
from spokelake.sources.csv_records import read_records
from spokelake.sources.feeds import TRIPS_JC, CsvFormat
from tests.support import plain_loader
from tests.support.odd_rows import generate_edge_case_csv
from tests.support.tables import make_gzip, make_upload, make_zip

THREE_FIELD_FORMAT = CsvFormat("gzip", 1, ("a", "b", "c"))
ACCEPTED_CASES = {
    b'1,"a,b",3': ("1", "a,b", "3"),
    b"2,NULL,\\N": ("2", None, None),
    b'3,"","NULL"': ("3", None, None),
    b"4,\xff\xfebad,\xe2\x82": ("4", "\ufffd\ufffdbad", "\ufffd"),
    b'5,"dq""x",a""b': ("5", 'dq"x', 'a""b'),
    b'6,"in\r\nside", "c" ': ("6", "in\nside", ' "c" '),
    b"short": ("short", None, None),
    b"l,o,n," + b"g" * 300: ("l", "o", "n"),
    "é".encode() * 256: ("é" * 256, None, None),
}


def collect_records(spark, csv_format, contents, **options):
    files_df = create_local_df(
        spark, "file_name string, content binary", contents.items()
    )
    return sorted(
        read_records(files_df, csv_format, **options).collect(),
        key=lambda row: (row.file_name, row.line_no or 0),
    )


def test_parses_accepted_records(spark):
    _, *records = collect_records(
        spark,
        THREE_FIELD_FORMAT,
        {"f": make_gzip(b"\r\n\n".join([b"a,b,c", *ACCEPTED_CASES]))},
    )
    assert [(row.a, row.b, row.c) for row in records] == list(ACCEPTED_CASES.values())
    assert {row.outcome for row in records} == {"accepted"}


def test_rejected_records_include_position_and_raw_text(spark):
    oversized_record = f'"two\nlines",{"x" * 257}'
    rows = collect_records(
        spark,
        THREE_FIELD_FORMAT,
        {"f": make_gzip(f'header\n\n{oversized_record}\nfine\n1,2,"open\nswallowed\n')},
    )
    assert [
        (row.outcome, row.line_no, row.reason, row.field_no, row.raw_text)
        for row in rows[1:]
    ] == [
        ("rejected", 3, "too_long", 2, oversized_record),
        ("accepted", 5, None, None, None),
        ("rejected", 6, "unclosed_quote", None, '1,2,"open\nswallowed'),
    ]


def test_archive_with_corrupt_entry_yields_no_records(spark):
    valid_zip = make_zip(("a.csv", "header\n1,2,3"), ("notes.txt", "some notes"))
    corrupt_zip = bytearray(valid_zip)
    corrupt_zip[valid_zip.index(b"notes.txt") + len("notes.txt") + 2] ^= 0xFF
    rows = collect_records(
        spark,
        CsvFormat("zip", 1, ("a",)),
        {"damaged": bytes(corrupt_zip), "sound": valid_zip},
    )
    outcomes = [(row.file_name, row.outcome, row.error is not None) for row in rows]
    assert outcomes == [
        ("damaged", "file", True),
        ("sound", "file", False),
        ("sound", "accepted", False),
    ]


@pytest.mark.parametrize("block_bytes", [1, 100, 5000])
def test_records_are_independent_of_block_boundaries(spark, block_bytes):
    contents = {
        f"{seed:02}": make_gzip(b"header\n" + generate_edge_case_csv(Random(seed), 40))
        for seed in range(20)
    }
    rows = collect_records(spark, TRIPS_JC.format, contents, block_bytes=block_bytes)
    expected_files = [
        plain_loader.parse(make_upload("landing", name, content), "trips_jc")
        for name, content in contents.items()
    ]
    accepted = [
        tuple(row[name] for name in TRIPS_JC.format.fields)
        for row in rows
        if row.outcome == "accepted"
    ]
    rejected = [
        (row.member, row.line_no, row.reason, row.field_no)
        for row in rows
        if row.outcome == "rejected"
    ]
    assert accepted == [record for file in expected_files for record in file.accepted]
    assert rejected == [record for file in expected_files for record in file.rejected]


@given(
    text=st.text('aé,"\n', max_size=40),
    block_bytes=st.integers(1, 50),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_blocks_cover_input_exactly_once(text, block_bytes, line_end):
    numbered_lines, fragments = [], []
    stream = io.BytesIO(f"{text}\n".replace("\n", line_end).encode())
    for block in blocks(stream, CsvFormat("gzip", 0, ("a",)), block_bytes):
        if block["kind"] == "piece":
            fragments.append(block["text"])
        else:
            assert block.get("pieces", 0) == len(fragments)
            numbered_lines += enumerate(
                ("".join(fragments) or block["text"]).split("\n"),
                start=block["line_no"],
            )
            fragments = []
    assert numbered_lines == list(enumerate(text.split("\n"), start=1))


@pytest.mark.parametrize(
    ("start", "repeated", "end", "last"),
    [
        (b'header\n1,"open', b"a,b\n", b"", ("unclosed", 2)),
        (b'header\n1,"closed late', b"a,b\n", b'"\nnext', ("lines", 2_000_003)),
        (b"header\n", b"a,b\r", b"", ("record", 2)),
        (b"", b"a,b\r", b"", ("lead", 1)),
    ],
    ids=[
        "unclosed quote",
        "quote that closes late",
        "record without line break",
        "file without line break",
    ],
)
def test_memory_and_block_size_are_bounded_for_pathological_input(
    start, repeated, end, last
):
    stream = io.BytesIO(start + repeated * 2_000_000 + end)
    block_bytes = 1 << 16
    tracemalloc.start()
    block_stats = [
        (len(block["text"]), block["kind"], block["line_no"])
        for block in blocks(stream, THREE_FIELD_FORMAT, block_bytes)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert block_stats[-1][1:] == last
    assert max(block_stats)[0] < 1_200_000 and peak_bytes < 4_000_000
