"""Test that streams and merges produce the same result regardless of batching and restarts."""

from datetime import datetime
from pathlib import Path

import pytest

from spokelake.jobs import JOBS
from spokelake.plans.ingest.loader import load
from spokelake.plans.ingest.loads import load_feeds
from spokelake.plans.silver.merge import MergedRides, silver_trips_merge
from spokelake.session import run_concurrently
from spokelake.sources.feeds import TRIPS_JC, WEATHER_YEAR
from spokelake.specification import get_job_sql
from spokelake.streaming.change_feed import ChangeFeed, deliver_trip_changes
from spokelake.streaming.landing import stream_landing_ingest
from tests.support.compare import assert_matches_sql, assert_same_rows, ride_ids
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import (
    append_rows,
    make_jc_upload,
    make_ny_upload,
    make_uploads_df,
    trip,
    make_weather_upload,
    write_tables,
)

STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if name.startswith("stream_") and get_job_sql(job)
]


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(lake.root).rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_sql_after_appends_restarts_and_batch_replay(
    spark, lake, tmp_path, name
):
    tables = generate_edge_case_tables(seed=2)
    source_tables = (
        ["weather_year"]
        if name == "stream_weather_upsert"
        else ["trips_ny", "trips_jc"]
    )
    data_dir = write_tables(
        tmp_path, **tables | {table: tables[table][::3] for table in source_tables}
    )
    for batch_no in (1, 2):
        JOBS[name](spark, data_dir, lake.root)
        delete_last_commit(lake)
        for table in source_tables:
            append_rows(data_dir, table, tables[table][batch_no::3])
    assert_matches_sql(
        JOBS[name](spark, data_dir, lake.root), data_dir, get_job_sql(JOBS[name])
    )


def test_streams_reset_when_table_is_recreated(spark, lake):
    ride = (
        "A,classic_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,First St,1,Second St,2"
    )
    uploads = make_uploads_df(
        make_ny_upload("202401", ride),
        make_jc_upload("202401", ride),
        make_weather_upload(2024, "USW00094728,20240105,TMAX,56"),
    )

    def load_and_stream():
        load_feeds(lake, uploads)
        results = run_concurrently(
            spark, lambda name: JOBS[name](spark, lake.root, lake.root), STREAMING_JOBS
        )
        return [sorted(df.drop("load_ts").collect()) for df in results]

    initial_results = load_and_stream()
    for feed in (TRIPS_JC, WEATHER_YEAR):
        lake.bronze(feed).recreate()
    assert all(initial_results) and load_and_stream() == initial_results


def test_each_appended_row_is_delivered_by_the_next_read(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "odd name %41", trips_ny=[trip("A"), trip("A")])
    deliver_trip_changes(spark, data_dir, lake.root)
    append_rows(data_dir, "trips_ny", [trip("A")])
    append_rows(data_dir, "trips_jc", [trip(None)])
    assert (
        ChangeFeed(
            spark,
            data_dir,
            "trips_ny",
            lake.path("streams", "trip_changes", "trips_ny"),
        ).unread_rows()
        == 1
    )
    for _read_no in (2, 3):
        delivered = deliver_trip_changes(spark, data_dir, lake.root).select(
            "city", "read_no", "ride_id"
        )
        assert_same_rows(
            delivered, [("NY", 1, "A"), ("NY", 1, "A"), ("NY", 2, "A"), ("JC", 2, None)]
        )


def test_streaming_ingest_applies_only_latest_upload(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stage_files=[make_jc_upload("202401", "A"), make_jc_upload("202402", "B")],
    )
    stream_landing_ingest(spark, data_dir, lake.root)
    delete_last_commit(lake)
    newer = make_jc_upload("202401", "C", at=datetime(2025, 1, 1))
    older = make_jc_upload("202402", "D", at=datetime(2023, 1, 1))
    append_rows(data_dir, "stage_files", [newer, older])
    stream_landing_ingest(spark, data_dir, lake.root)
    assert ride_ids(lake.read("trips_jc")) == ["B", "C"]


def test_change_feed_tracks_bronze_loads(spark, lake):
    def open_feed():
        return ChangeFeed(spark, lake.root, "trips_jc", lake.path("consumer"))

    load(lake.bronze(TRIPS_JC), make_uploads_df(make_jc_upload("202401", "A", "A")))
    assert open_feed().unread_rows() == open_feed().unread_rows() == 2
    open_feed().read(1)
    delete_last_commit(lake)
    load(
        lake.bronze(TRIPS_JC),
        make_uploads_df(make_jc_upload("202401", "B", at=datetime(2025, 1, 1))),
    )
    open_feed().read(2)
    assert open_feed().unread_rows() == 0
    assert_same_rows(
        open_feed().delivered().select("read_no", "ride_id"),
        [(1, "A"), (1, "A"), (2, "B")],
    )
    lake.bronze(TRIPS_JC).recreate()
    load(lake.bronze(TRIPS_JC), make_uploads_df(make_jc_upload("202401", "C")))
    assert open_feed().unread_rows() == 1


def test_merge_resumes_from_batch_log(spark, lake, tmp_path):
    def merge():
        return silver_trips_merge(spark, data_dir, lake.root)

    january, april, may, june = (datetime(2024, month, 1) for month in (1, 4, 5, 6))
    initial_rows = [
        trip("A", load_ts=january),
        trip("B", load_ts=january),
        trip("A", load_ts=may, end_lat=None),
    ]
    data_dir = write_tables(tmp_path, trips_ny=initial_rows)
    merge()
    # Simulate a crash after writing the second batch but before logging it.
    next(Path(MergedRides(lake).log.path).glob("batch=2/*/_SUCCESS")).unlink()
    append_rows(
        data_dir, "trips_ny", [trip("B", load_ts=june), trip("C", load_ts=june)]
    )
    merge()
    append_rows(data_dir, "trips_jc", [trip("A", load_ts=april)])
    expected = [
        ("NY", "2024-Q1", 2, 0, 0, 2),
        ("NY", "2024-Q2", 1, 1, 1, 3),
        ("JC", "2024-Q2", 1, 0, 0, 1),
    ]
    assert_same_rows(merge(), expected)
    assert_same_rows(merge(), expected)
    stored = MergedRides(lake).table.read().select("city", "ride_id", "end_lat")
    assert_same_rows(
        stored,
        [
            ("NY", "A", None),
            ("NY", "B", "40.71"),
            ("NY", "C", "40.71"),
            ("JC", "A", "40.71"),
        ],
    )


def test_merge_handles_same_load_timestamp_and_late_arriving_rows(
    spark, lake, tmp_path
):
    january, march, june = (datetime(2024, month, 1) for month in (1, 3, 6))
    data_dir = write_tables(
        tmp_path,
        trips_ny=[
            trip("A", load_ts=january),
            trip("A", load_ts=june),
            trip("B", load_ts=june),
        ],
    )
    silver_trips_merge(spark, data_dir, lake.root)
    append_rows(
        data_dir,
        "trips_ny",
        [
            trip("C", load_ts=june),
            trip("A", load_ts=june, end_lat="41"),
            trip("D", load_ts=march),
        ],
    )
    append_rows(data_dir, "trips_ny", [trip("A", load_ts=march, end_lat="outdated")])
    assert_matches_sql(
        silver_trips_merge(spark, data_dir, lake.root),
        data_dir,
        get_job_sql(silver_trips_merge),
    )
    stored = MergedRides(lake).table.read().select("ride_id", "end_lat")
    assert_same_rows(
        stored, [("A", "41"), ("B", "40.71"), ("C", "40.71"), ("D", "40.71")]
    )
