"""Test the staged-file ingestion jobs against a character-by-character reference loader."""

import hashlib
import re
from datetime import datetime

import pytest

from spokelake.jobs import JOBS
from spokelake.schemas import RIDE_FIELDS
from tests.support import plain_loader as plain
from tests.support.compare import assert_same_rows
from tests.support.tables import table_rows

RUN_TIMES = (
    datetime(2025, 6, 15, 3),
    datetime(2025, 6, 29, 3),
    datetime(2026, 4, 12, 3),
)


@pytest.fixture
def uploads(data_dir):
    return table_rows(data_dir, "stage_files")


def parse_all_files(uploads):
    return [
        (table, *file)
        for table in plain.REFRESHED_TABLES
        for file in plain.parse_feed(uploads, table).items()
    ]


@pytest.mark.parametrize("table", plain.FEED_RULES)
def test_table_contains_accepted_records(spark, data_dir, uploads, table):
    files = plain.parse_feed(uploads, table)
    expected = [
        (*record, plain.get_file_name(path))
        for path, file in files.items()
        for record in file.accepted
    ]
    assert_same_rows(JOBS[f"load_{table}"](spark, data_dir), expected)


def test_load_history_records_outcome_per_file(spark, data_dir, uploads):
    expected = []
    for table, path, file in parse_all_files(uploads):
        num_rows = len(file.accepted)
        num_errors = len(file.rejected) if file.has_csv else 1
        status = (
            "LOADED"
            if not num_errors
            else "PARTIALLY_LOADED" if num_rows else "LOAD_FAILED"
        )
        expected.append(
            (
                table,
                path,
                status,
                num_rows,
                num_rows + len(file.rejected),
                num_errors,
                num_errors > 0,
            )
        )
    outcomes = JOBS["load_file_outcomes"](spark, data_dir)
    assert_same_rows(
        outcomes.withColumn(
            "first_error_message", outcomes.first_error_message.isNotNull()
        ),
        expected,
    )


def test_quarantine_contains_rejected_records(spark, data_dir, uploads):
    expected = [
        (table, path, *reject)
        for table, path, file in parse_all_files(uploads)
        for reject in file.rejected
    ]
    assert_same_rows(JOBS["load_rejected_records"](spark, data_dir), expected)


def test_weekly_refresh_loads_new_and_changed_files(spark, data_dir, uploads):
    history = {table: {} for table in plain.REFRESHED_TABLES}
    expected = []

    def count_rows(files, table):
        return sum(len(plain.parse(file, table).accepted) for file in files.values())

    for run_no, run_time in enumerate(RUN_TIMES, start=1):
        trip_rows = 0
        for table, seen in history.items():
            should_run = table != "weather_year" or trip_rows > 0
            files = (
                plain.get_feed_uploads(uploads, table, run_time) if should_run else {}
            )
            batch = {
                path: file
                for path, file in files.items()
                if file["content"] != seen.get(path, {}).get("content")
            }
            seen.update(batch)
            trip_rows += count_rows(batch, table)
            outcome = "SUCCEEDED" if should_run else "SKIPPED"
            expected.append(
                (
                    run_no,
                    table,
                    outcome,
                    len(batch),
                    count_rows(batch, table),
                    count_rows(seen, table),
                )
            )
    assert_same_rows(JOBS["refresh_bronze_weekly"](spark, data_dir), expected)


def test_reload_replaces_only_changed_files(spark, data_dir, uploads):
    expected = []
    for table in plain.REFRESHED_TABLES:
        previous_uploads = plain.get_feed_uploads(uploads, table, RUN_TIMES[0])
        for path, file in plain.get_feed_uploads(uploads, table).items():
            old_file = previous_uploads.get(path)
            action = (
                "new"
                if not old_file
                else (
                    "unchanged"
                    if old_file["content"] == file["content"]
                    else "replaced"
                )
            )
            rows_before = len(plain.parse(old_file, table).accepted) if old_file else 0
            expected.append(
                (
                    table,
                    path,
                    action,
                    rows_before,
                    len(plain.parse(file, table).accepted),
                )
            )
    assert_same_rows(JOBS["reload_changed_files"](spark, data_dir), expected)


def test_restart_does_not_lose_or_duplicate_rows(spark, data_dir, uploads):
    files = plain.parse_feed(uploads, "trips_ny")
    expected = [
        (path, len(file.accepted), 1, len(file.accepted))
        for path, file in files.items()
    ]
    assert_same_rows(JOBS["load_resume_after_stop"](spark, data_dir), expected)


def test_reset_reloads_only_the_recreated_table(spark, data_dir, uploads):
    expected = []
    for table in plain.REFRESHED_TABLES:
        files, is_reset = plain.parse_feed(uploads, table), table == "trips_jc"
        num_rows = sum(len(file.accepted) for file in files.values())
        expected += [
            ("created", table, 0, 0),
            ("loaded", table, num_rows, len(files)),
            ("reset", table, 0 if is_reset else num_rows, 0),
            ("reloaded", table, num_rows, len(files) if is_reset else 0),
        ]
    assert_same_rows(JOBS["reset_and_reload_bronze"](spark, data_dir), expected)


def test_streaming_ingest_keeps_latest_file_versions(spark, data_dir, uploads):
    expected = []
    for path, upload in plain.get_feed_uploads(uploads, "trips_jc").items():
        file = plain.parse(upload, "trips_jc")
        ride_ids = {record[0] for record in file.accepted} - {None}
        expected.append(
            (
                path,
                upload["file_id"],
                len(file.accepted),
                len(ride_ids),
                len(file.rejected),
            )
        )
    assert_same_rows(JOBS["stream_landing_ingest"](spark, data_dir), expected)


def test_inventory_lists_every_zip_member(spark, data_dir, uploads):
    expected = []
    for path, file in plain.get_latest_uploads(uploads, "trips").items():
        if not path.endswith(".zip"):
            continue
        entries = list(enumerate(plain.decompress_entries(file), start=1))
        csv_indices = [i for i, (member, _) in entries if plain.holds_csv(member)]
        rows = [
            (path, i, member, len(data), i in csv_indices, i in csv_indices[:1])
            for i, (member, data) in entries
        ]
        expected += rows or [(path, 0, None, None, False, False)]
    assert_same_rows(JOBS["zip_member_inventory"](spark, data_dir), expected)


def test_header_audit_finds_skipped_data_lines(spark, data_dir, uploads):
    expected = [
        (table, path, member, line_no, line)
        for table in plain.REFRESHED_TABLES
        for path, file in plain.get_feed_uploads(uploads, table).items()
        for member, data in plain.decompress_entries(file)
        for line_no, line in enumerate(
            plain.physical_lines(data)[: plain.FEED_RULES[table].skipped_lines], start=1
        )
        if plain.holds_csv(member)
        and line
        and not line.startswith(("#", "ride_id,", "ID,"))
    ]
    assert_same_rows(JOBS["header_skip_audit"](spark, data_dir), expected)


def test_landing_reports_on_every_folder_and_month(spark, data_dir, uploads):
    files = {
        path.rpartition("/")[::2]: file
        for path, file in plain.get_latest_uploads(uploads, "trips").items()
    }
    months = [f"{2024 + offset // 12}{offset % 12 + 1:02}" for offset in range(28)]

    def get_outcome(folder, month):
        for name in (
            f"JC-{month}-bikeshare-tripdata.csv.zip",
            f"JC-{month}-bikeshare-tripdata.zip",
        ):
            if (folder, name) in files:
                for member, data in plain.decompress_entries(files[folder, name]):
                    if plain.holds_csv(member):
                        return (
                            "landed",
                            name,
                            member,
                            len(data),
                            hashlib.md5(data).hexdigest(),
                        )
                return "failed", name, None, None, None
        return "missing", None, None, None, None

    expected = [
        (folder, month, *get_outcome(folder, month))
        for folder in dict(files.keys())
        for month in months
    ]
    assert_same_rows(JOBS["land_jc_months"](spark, data_dir), expected)


def test_layout_check_counts_fields_in_every_csv_member(spark, data_dir, uploads):
    def check_layout(data, skipped_lines, columns):
        lines = plain.physical_lines(data)
        width = len(columns)
        headers = [
            re.sub('[\ufeff" ]', "", line).lower().split(",")
            for line in lines[:skipped_lines]
        ]
        line_no, names = next(
            (
                (n, header)
                for n, header in enumerate(headers, 1)
                if {*header} & {*columns}
            ),
            (None, []),
        )
        status = (
            "match"
            if names[:width] == columns
            else "moved" if {*names} >= {*columns} else "different"
        )
        records = (
            fields
            for _, fields in plain.records("\n".join(lines[skipped_lines:]), 1)
            if fields
        )
        widths = [
            len(fields) for fields in records if max(map(len, fields[:width])) <= 256
        ]
        counts = (
            len(widths),
            sum(n < width for n in widths),
            sum(n > width for n in widths),
        )
        return line_no, status if line_no else "no_header", *counts

    weather_fields = "id date element data_value m_flag q_flag s_flag obs_time".split()
    expected = [
        (
            table,
            path,
            member,
            *check_layout(data, plain.FEED_RULES[table].skipped_lines, columns),
        )
        for table, columns in zip(
            plain.REFRESHED_TABLES,
            (list(RIDE_FIELDS), list(RIDE_FIELDS), weather_fields),
        )
        for path, file in plain.get_feed_uploads(uploads, table).items()
        for member, data in plain.decompress_entries(file)
        if plain.holds_csv(member)
    ]
    assert_same_rows(JOBS["file_layout_check"](spark, data_dir), expected)
