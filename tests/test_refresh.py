"""Test conditional weather loading and logging in the weekly refresh."""

from datetime import datetime

import pytest

from spokelake.plans.ingest import refresh as module
from spokelake.plans.ingest.loader import load
from spokelake.plans.ingest.refresh import (
    TRIPS_TASK,
    WEATHER_TASK,
    get_change_offsets,
    refresh,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_jc_upload,
    make_ny_upload,
    make_uploads_df,
    make_weather_upload,
)

WEATHER_UPLOAD = make_weather_upload(2024, "USW00094728,20240101,TMAX,50")
NY = make_ny_upload("202401", "A")
JC = make_jc_upload("202401", "B", "C")
LONG_MESSAGE = "stage not reachable " * 100


def inject_load_failure(table_name, monkeypatch):
    def failing_load(table, *args):
        if table.feed.table == table_name:
            raise OSError(LONG_MESSAGE)
        return load(table, *args)

    monkeypatch.setattr(module, "load", failing_load)


@pytest.mark.parametrize(
    ("trips", "loads_weather"),
    [([NY], True), ([JC], True), ([], False), ([make_jc_upload("202401")], False)],
    ids=["New York only", "Jersey City only", "no file", "a file without records"],
)
def test_weather_is_loaded_only_after_new_rides(lake, trips, loads_weather):
    assert (
        "weather_year" in refresh(lake, make_uploads_df(*trips, WEATHER_UPLOAD))
    ) == loads_weather
    assert lake.read("weather_year").count() == loads_weather


def test_steps_and_tasks_are_logged_and_new_rides_trigger_weather_once(lake):
    first_run = datetime(2024, 6, 2, 3)
    second_run = datetime(2024, 6, 9, 3)
    lake.set_up()
    for scheduled_time in (first_run, second_run):
        refresh(lake, make_uploads_df(NY, JC, WEATHER_UPLOAD), scheduled_time)
    steps = [
        (row.task_name, row.outcome)
        for row in lake.read("load_log").orderBy("run_ts").collect()
    ]
    trip_steps = [("LOAD_TRIPS_NY", "OK"), ("LOAD_TRIPS_JC", "OK")]
    assert steps == [
        *trip_steps,
        ("LOAD_WEATHER_YEAR", "OK"),
        *trip_steps,
        ("LOAD_WEATHER_YEAR", "SKIPPED"),
    ]
    runs = lake.read("task_runs")
    assert_same_rows(
        runs.select("scheduled_time", "name", "state"),
        [
            (first_run, TRIPS_TASK, "SUCCEEDED"),
            (first_run, WEATHER_TASK, "SUCCEEDED"),
            (second_run, TRIPS_TASK, "SUCCEEDED"),
            (second_run, WEATHER_TASK, "SKIPPED"),
        ],
    )
    assert runs.select("run_id").distinct().count() == 2
    lake.set_up()
    assert lake.read("load_log").isEmpty()


def test_weather_task_is_skipped_when_trip_task_fails(lake, monkeypatch):
    inject_load_failure("trips_jc", monkeypatch)
    with pytest.raises(OSError):
        refresh(lake, make_uploads_df(NY, WEATHER_UPLOAD))
    assert_same_rows(
        lake.read("task_runs").select("name", "state", "error_message"),
        [
            (TRIPS_TASK, "FAILED", f"OSError: {LONG_MESSAGE}"),
            (WEATHER_TASK, "SKIPPED", None),
        ],
    )


def test_failed_weather_task_stays_pending_and_can_be_retried_alone(lake, monkeypatch):
    uploads = make_uploads_df(JC, WEATHER_UPLOAD)
    inject_load_failure("weather_year", monkeypatch)
    with pytest.raises(OSError):
        refresh(lake, uploads)
    assert_same_rows(
        get_change_offsets(lake), [("trips_ny", 0, 0, 0), ("trips_jc", 1, 0, 2)]
    )
    monkeypatch.undo()
    assert list(refresh(lake, uploads, tasks=[WEATHER_TASK])) == ["weather_year"]
    assert_same_rows(
        get_change_offsets(lake), [("trips_ny", 0, 0, 0), ("trips_jc", 1, 1, 0)]
    )


def test_unknown_tasks_are_rejected(lake):
    with pytest.raises(ValueError, match="TSK_SILVER"):
        refresh(lake, make_uploads_df(), tasks=["TSK_SILVER"])
