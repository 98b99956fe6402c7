"""Test incremental loads: idempotency, re-uploads, crash recovery and table resets."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from spokelake.plans.ingest.loader import LoadSummary, load, write_records
from spokelake.schemas import TABLE_SCHEMAS
from spokelake.sources.feeds import TRIPS_JC
from spokelake.sources.lake import BRONZE_TABLES
from tests.support.compare import assert_same_rows, ride_ids
from tests.support.tables import make_jc_upload, make_uploads_df

EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 7, 1)
OVERSIZED_VALUE = "x" * 257


def test_new_tables_are_empty_with_expected_schema(spark, lake):
    lake.set_up()
    for name in BRONZE_TABLES:
        assert (
            lake.read(name).dtypes
            == spark.createDataFrame([], TABLE_SCHEMAS[name]).dtypes
        )
        assert lake.read(name).isEmpty()


def test_load_is_idempotent(lake):
    table = lake.bronze(TRIPS_JC)
    uploads = make_uploads_df(
        make_jc_upload("202401", "A", "A", OVERSIZED_VALUE),
        make_jc_upload("202402", "B"),
    )
    assert load(table, uploads) == LoadSummary(files_taken=2, rows_loaded=3, errors=1)
    assert load(table, uploads) == LoadSummary()
    assert ride_ids(table.read()) == ["A", "A", "B"]
    (load_time,) = table.read().select("load_ts").distinct().collect()
    assert abs(datetime.now(UTC) - load_time.load_ts.replace(tzinfo=UTC)) < timedelta(
        minutes=30
    )
    assert_same_rows(
        lake.read("load_history").select("last_load_time"), [load_time] * 2
    )
    assert_same_rows(table.quarantine().select("raw_text"), [(OVERSIZED_VALUE,)])


def test_only_newer_uploads_with_changed_content_replace_rows(lake):
    table = lake.bronze(TRIPS_JC)
    load(
        table,
        make_uploads_df(
            *(
                make_jc_upload("202401", folder, OVERSIZED_VALUE, folder=folder)
                for folder in "abcde"
            )
        ),
    )
    before = dict(table.read().select("ride_id", "load_ts").collect())
    reuploads = make_uploads_df(
        make_jc_upload("202401", "a", OVERSIZED_VALUE, folder="a", at=LATER),
        make_jc_upload("202401", "corrected", folder="b", at=LATER),
        make_jc_upload("202401", folder="c", at=LATER) | {"content": b"cut off"},
        make_jc_upload("202401", "outdated", folder="d", at=EARLIER),
    )
    assert load(table, reuploads) == LoadSummary(files_taken=2, rows_loaded=1, errors=1)
    after = dict(table.read().select("ride_id", "load_ts").collect())
    assert after.pop("corrected") > before["b"]
    assert after == {ride_id: before[ride_id] for ride_id in "ade"}
    assert sorted(row.file_name[0] for row in table.quarantine().collect()) == [
        "a",
        "d",
        "e",
    ]


def test_multi_block_records_are_loaded_or_quarantined_with_full_text(lake):
    large_value = "é,1\n" * 700_000
    too_long = f'long,"{large_value}"'
    unclosed = f'open,"{large_value}end'
    table = lake.bronze(TRIPS_JC)
    extra_field = f'B{"," * 13}"{large_value}"'
    load(
        table,
        make_uploads_df(
            make_jc_upload("202401", "A", too_long, extra_field, "C", unclosed),
            make_jc_upload("202402", "sibling"),
        ),
    )
    assert ride_ids(table.read()) == ["A", "B", "C", "sibling"]
    expected_rejects = [(3, "too_long", 2), (1_400_006, "unclosed_quote", None)]
    assert_same_rows(
        table.quarantine().select("line_no", "reason", "field_no"), expected_rejects
    )
    chunks = table.quarantined_text().orderBy("line_no", "piece_no").collect()
    assert "".join(chunk.raw_text for chunk in chunks) == too_long + unclosed


def test_rows_are_visible_only_after_load_is_committed(lake):
    table = lake.bronze(TRIPS_JC)
    uploads = make_uploads_df(make_jc_upload("202401", "A"))
    write_records(table, uploads)
    assert table.read().isEmpty()
    assert load(table, uploads) == LoadSummary(files_taken=1, rows_loaded=1)
    assert ride_ids(table.read()) == ["A"]


def test_files_from_incomplete_write_are_ignored(lake):
    table = lake.bronze(TRIPS_JC)
    uploads = make_uploads_df(make_jc_upload("202401", "A"))
    write_records(table, uploads)
    (marker,) = Path(lake.root).rglob("_SUCCESS")
    marker.unlink()
    load(table, uploads)
    assert (
        ride_ids(table.read())
        == ride_ids(lake.spark.read.parquet(table.inserted_rows_path()))
        == ["A"]
    )


def test_recreating_table_clears_history_and_consumer_offsets(lake):
    uploads = make_uploads_df(make_jc_upload("202401", "A"))
    load(lake.bronze(TRIPS_JC), uploads)
    lake.bronze(TRIPS_JC).advance("consumer")
    lake.bronze(TRIPS_JC).recreate()
    assert lake.read("trips_jc").isEmpty() and lake.read("load_history").isEmpty()
    assert load(lake.bronze(TRIPS_JC), uploads).files_taken == 1
    assert lake.bronze(TRIPS_JC).unread_rows("consumer") == 1
