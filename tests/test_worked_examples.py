"""Test every job that has an SQL specification against hand-calculated results on a small dataset.

The SQL and the jobs have the same authors, so these examples guard against bugs common to both.
"""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from spokelake.jobs import JOBS
from spokelake.schemas import TABLE_SCHEMAS
from spokelake.specification import get_job_sql
from tests.support.compare import assert_same_rows
from tests.support.tables import trip, make_upload, write_tables

PARK, NEWARK = "USW00094728", "USW00014734"
MAY_FILE = "202405-bikeshare-tripdata.zip"
JUNE_FILE = "202406-bikeshare-tripdata.zip"
JC_FILE = "JC-202405-bikeshare-tripdata.csv.gz"
JC_ARCHIVE = "JC-202405-bikeshare-tripdata.csv.zip"
FIRST = datetime(2024, 6, 9, 3)
SECOND = datetime(2024, 6, 16, 3)
THIRD = datetime(2024, 7, 7, 3)
RECENT = datetime(2026, 4, 6)
MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
LAST_DAY = date(2024, 6, 26)
TRIPS = "TSK_BRONZE_TRIPS"
WEATHER = "TSK_BRONZE_WEATHER"
# Distance between the stations: station 2 is 0.01 degrees of latitude north of station 1.
KM_PER_HUNDREDTH_DEGREE = 6371 * math.pi / 180 / 100


def may_1(hour, minute=0):
    return datetime(2024, 5, 1, hour, minute)


def make_ride(ride_id, start_time, end_time, day="2024-05-01", **overrides):
    return trip(
        ride_id,
        **{
            "started_at": f"{day} {start_time}:00",
            "ended_at": f"{day} {end_time}:00",
            "end_lng": "-74.00",
        }
        | overrides,
    )


def table(name, *rows):
    return [
        dict(
            zip(
                (column.split()[0] for column in TABLE_SCHEMAS[name].split(",")),
                row,
                strict=True,
            )
        )
        for row in rows
    ]


def make_observation(day, element, value, load_ts=FIRST, q_flag=None, station=PARK):
    return (
        station,
        f"202405{day:02}",
        element,
        value,
        None,
        q_flag,
        None,
        None,
        "2024.csv.gz",
        load_ts,
    )


# New York's May file was loaded twice. The reload extends ride A from 10 to 20 minutes, removes B and adds C.
# June's file has ride D, which starts at the renamed station 1 and ends 111 m from it, and a row with no ID or valid timestamp.
INPUT = {
    "trips_ny": [
        make_ride("A", "08:00", "08:10"),
        make_ride(
            "B",
            "08:05",
            "08:15",
            member_casual=" Casual",
            rideable_type="electric_bike",
        ),
        make_ride("A", "08:00", "08:20", load_ts=SECOND),
        make_ride("C", "09:00", "09:00", load_ts=SECOND),
        make_ride(
            "D",
            "17:00",
            "17:30",
            LAST_DAY,
            start_station_name="1st St",
            end_station_id=None,
            end_lat="40.701",
        )
        | {"source_file": JUNE_FILE, "load_ts": THIRD},
        {"started_at": "soon", "source_file": JUNE_FILE, "load_ts": THIRD},
    ],
    "trips_jc": [
        make_ride("A", "08:30", "08:35", start_station_id="1b", source_file=JC_FILE)
    ],
    "weather_year": table(
        "weather_year",
        make_observation(1, "TMAX", "250"),
        make_observation(1, "TMAX", "200", SECOND),
        make_observation(2, "TMAX", "999", q_flag="X"),
        make_observation(4, "TMAX", "260"),
        make_observation(1, "PRCP", "0"),
        make_observation(1, "PRCP", "120", station=NEWARK),
    ),
    "weather_station": table(
        "weather_station",
        make_observation(1, "TMAX", "200"),
        make_observation(4, "TMAX", "261"),
        make_observation(5, "TMAX", "1"),
    ),
    "stage_files": [
        make_upload("trips", f"a/{MAY_FILE}", b"old", datetime(2024, 6, 1)),
        make_upload("trips", f"a/{MAY_FILE}", b"newer", SECOND),
        make_upload("trips", f"a/{JC_ARCHIVE}", b"", FIRST),
        make_upload("landing", f"a/{JC_FILE}", b"x", FIRST),
    ],
    "bucket_listing": table(
        "bucket_listing",
        ("by_year/2024.csv.gz", "10.5", None, None, "weather_year"),
        ("by_year/2023.csv.gz", "99", None, None, "weather_year"),
        (f"by_station/{PARK}.csv.gz", "3", None, None, "weather_station"),
    ),
    "load_history": table(
        "load_history",
        ("BRONZE.TRIPS_NY", f"a/{MAY_FILE}", "LOADED", 2, 2, 0, None, FIRST),
        (
            "bronze.weather_year",
            "a/2024.csv.gz",
            "PARTIALLY_LOADED",
            6,
            9,
            3,
            "bad line 7",
            RECENT,
        ),
    ),
    "load_log": table("load_log", (FIRST, "LOAD_TRIPS_NY", "OK", None)),
    "task_runs": table(
        "task_runs",
        (1, TRIPS, 1, "lake", "SUCCEEDED", FIRST, FIRST, None),
        (1, WEATHER, 1, "lake", "FAILED", FIRST, FIRST, "no stage"),
        (2, TRIPS, 1, "lake", "FAILED", THIRD, THIRD, "no stage"),
        (2, TRIPS, 2, "lake", "SUCCEEDED", THIRD, THIRD, None),
        (2, WEATHER, 1, "lake", "SUCCEEDED", THIRD, THIRD, None),
        (3, "CLEAN_UP", 1, "lake", "SCHEDULED", RECENT, None, None),
    ),
}

# Maps each job to a filter condition on its output and the complete list of rows expected to match.
EXPECTED = {
    "resolve_month_files": (
        "archive IS NOT NULL",
        [("a", "202405", JC_ARCHIVE, FIRST)],
    ),
    "stage_listing": (
        "size > 1",
        [("trips", f"a/{MAY_FILE}", 5, hashlib.md5(b"newer").hexdigest(), SECOND)],
    ),
    "stage_size_by_layout": ("true", [("BY_YEAR", 11), ("BY_STATION", 3)]),
    "file_pattern_match": (
        "NOT ny",
        [
            ("trips", f"a/{JC_ARCHIVE}", JC_ARCHIVE, False, False, False, None),
            ("landing", f"a/{JC_FILE}", JC_FILE, False, True, False, "trips_jc"),
        ],
    ),
    "pending_files": (
        "true",
        [
            ("trips_ny", f"a/{MAY_FILE}", "changed", SECOND, FIRST),
            ("trips_jc", f"a/{JC_FILE}", "new", FIRST, None),
        ],
    ),
    "missing_months": (
        "yyyymm IN ('202405', '202406')",
        [("JC", "202406", "JC-202406-bikeshare-tripdata.csv.gz")],
    ),
    "rows_per_file": (
        "true",
        [("JC", JC_FILE, 1), ("NY", MAY_FILE, 4), ("NY", JUNE_FILE, 2)],
    ),
    "raw_range_by_type": (
        "max_start_raw > '2024-06'",
        [
            ("2024-05-01 08:00:00", "2024-06-26 17:00:00", "classic_bike", "member"),
            ("soon", "soon", None, None),
        ],
    ),
    "bike_type_distribution": (
        "city = 'NY'",
        [("NY", "classic_bike", 4), ("NY", "electric_bike", 1), ("NY", None, 1)],
    ),
    "table_counts": ("true", [("trips_ny", 6), ("trips_jc", 1), ("weather_year", 6)]),
    "table_counts_with_total": ("tabla = 'Total'", [("Total", 13)]),
    "bronze_freshness": (
        "table_name = 'trips_ny'",
        [("trips_ny", THIRD, 177 + 365 + 103)],
    ),
    "monthly_trips_by_city": ("true", [("202405", 1, 4, 5), ("202406", None, 2, None)]),
    "weather_obs_by_station_year": (
        "true",
        [(NEWARK, "2024", 1), (PARK, "2024", 3), (PARK, "2024", 5)],
    ),
    "weather_elements": ("true", [("TMAX", 4), ("PRCP", 2)]),
    "weather_station_range": (
        "true",
        [(PARK, "20240501", "20240504", 0.0), (NEWARK, "20240501", "20240501", 0.0)],
    ),
    "copy_history_last_week": ("true", [tuple(INPUT["load_history"][1].values())]),
    "run_log_latest": ("true", [(FIRST, "LOAD_TRIPS_NY", "OK", None)]),
    "task_history_latest": (
        "run_id = 3 OR attempt = 2",
        [(2, TRIPS, 2, "lake", "SUCCEEDED", THIRD, THIRD, None)],
    ),
    "task_status": (
        f"name != '{WEATHER}'",
        [
            ("lake", TRIPS, "SUCCEEDED", THIRD, THIRD, None),
            ("lake", "CLEAN_UP", None, None, None, RECENT),
        ],
    ),
    "gate_has_new_rows": (
        "run_weather",
        [
            (time.replace(hour=4), 2, jc_rows, True)
            for time, jc_rows in ((FIRST, 1), (SECOND, 0), (THIRD, 0))
        ],
    ),
    "verify_bronze_report": (
        "table_name = 'weather_year'",
        [
            ("rows", "weather_year", None, 6),
            ("element", "weather_year", "TMAX", 4),
            ("element", "weather_year", "PRCP", 2),
            ("load_errors", "weather_year", "PARTIALLY_LOADED", 3),
        ],
    ),
    "bronze_health_history": (
        "loads > 0",
        [
            (datetime(2024, 6, 10), "trips_ny", 2, 1, 0, 0, 5, "202401"),
            (RECENT, "weather_year", 6, 1, 3, 0, None, None),
            (datetime(2026, 4, 13), "weather_year", 6, 1, 3, 0, None, None),
        ],
    ),
    "bronze_column_profile": (
        "column_name = 'member_casual'",
        [
            ("trips_ny", "member_casual", 6, 1, 2, 6, 7, 0),
            ("trips_jc", "member_casual", 1, 0, 1, 6, 6, 0),
        ],
    ),
    "history_reconciliation": (
        "table_name != 'trips_jc'",
        [
            ("trips_ny", MAY_FILE, 2, 4, "rows_extra"),
            ("trips_ny", JUNE_FILE, None, 2, "no_history"),
            ("weather_year", "2024.csv.gz", 6, 6, "match"),
        ],
    ),
    "load_error_trend": (
        "error_count > 0",
        [("weather_year", date(2026, 4, 1), 1, 0, 9, 3, "bad line N")],
    ),
    "duplicate_ride_ids": ("true", [("A", 3, 3, 3, 2, FIRST, SECOND)]),
    "trip_quality_by_file": (
        "city = 'NY'",
        [
            ("NY", MAY_FILE, 4, 0, 0, 0, 1, 0, 0, 0, 1),
            ("NY", JUNE_FILE, 2, 0, 1, 1, 0, 0, 2, 1, 1),
        ],
    ),
    "late_rides_by_file": (
        "city = 'NY'",
        [
            ("NY", MAY_FILE, 0, 4, 1.0),
            ("NY", JUNE_FILE, 0, 1, 0.5),
            ("NY", JUNE_FILE, None, 1, 0.5),
        ],
    ),
    "daily_volume_anomalies": ("true", [("NY", LAST_DAY, 1, 0.0, "high")]),
    "file_reload_diff": (
        "true",
        [
            ("NY", MAY_FILE, SECOND, *change, FIRST)
            for change in (("A", "changed"), ("B", "removed"), ("C", "added"))
        ],
    ),
    "compact_reloaded_files": (
        "city = 'NY'",
        [("NY", MAY_FILE, 2, SECOND, 4, 2), ("NY", JUNE_FILE, 1, THIRD, 2, 2)],
    ),
    "weather_coverage_gaps": (
        "true",
        [(PARK, "TMAX", date(2024, 5, 2), date(2024, 5, 3), 2)],
    ),
    "weather_layout_diff": ("true", [(PARK, 2024, 2, 1, 1, 1)]),
    "task_failure_streaks": ("true", [("lake", WEATHER, 1, FIRST, FIRST, 1, THIRD)]),
    "task_schedule_audit": (
        "run_id = 2 OR due_at < TIMESTAMP_NTZ '2024-06-20'",
        [
            ("lake", FIRST, 1, "SUCCEEDED", "FAILED", "failed"),
            ("lake", SECOND, None, None, None, "missed"),
            ("lake", THIRD, 2, "SUCCEEDED", "SUCCEEDED", "ok"),
        ],
    ),
    "silver_trips": (
        "ride_id IN ('B', 'C')",
        [
            (
                "NY",
                "B",
                "electric_bike",
                may_1(8, 5),
                may_1(8, 15),
                600.0,
                "First St",
                "1",
                "Second St",
                "2",
            )
            + (40.7, -74.0, 40.71, -74.0, "casual", MAY_FILE)
        ],
    ),
    "silver_trips_quarantine": (
        "true",
        [
            (
                "NY",
                "A",
                "2024-05-01 08:00:00",
                "2024-05-01 08:10:00",
                MAY_FILE,
                FIRST,
                "superseded",
            ),
            (
                "NY",
                "C",
                "2024-05-01 09:00:00",
                "2024-05-01 09:00:00",
                MAY_FILE,
                SECOND,
                "not_after_start",
            ),
            ("NY", None, "soon", None, JUNE_FILE, THIRD, "no_ride_id"),
        ],
    ),
    "silver_trips_merge": (
        "true",
        [
            ("NY", "2024-Q2", 3, 0, 0, 3),
            ("NY", "2024-Q3", 1, 0, 0, 4),
            ("JC", "2024-Q2", 1, 0, 0, 1),
        ],
    ),
    "silver_weather_stations": (
        "element = 'TMAX'",
        [
            (PARK, MAY, "TMAX", 200, False, SECOND),
            (PARK, date(2024, 5, 4), "TMAX", 260, False, FIRST),
        ],
    ),
    "silver_weather_daily": (
        "day < '2024-05-04'",
        [
            (PARK, MAY, 20.0, None, 0.0, None, None, None),
            (NEWARK, MAY, None, None, 12.0, None, None, None),
        ],
    ),
    "weather_gap_fill": (
        "origin = 'filled'",
        [
            (PARK, "TMAX", date(2024, 5, 2), 22.0, "filled"),
            (PARK, "TMAX", date(2024, 5, 3), 24.0, "filled"),
        ],
    ),
    "silver_stations": (
        "station_id != '1b'",
        [
            ("1", "First St", 2, 40.7, -74.0, 5, 0),
            ("2", "Second St", 1, 40.71, -74.0, 0, 5),
        ],
    ),
    "station_name_history": (
        "station_id = '1'",
        [("1", 1, "First St", MAY, JUNE, False), ("1", 2, "1st St", JUNE, None, True)],
    ),
    "snap_dockless_ends": (
        "true",
        [("NY", "D", "40.701", "-74.00", "1", 100 * KM_PER_HUNDREDTH_DEGREE)],
    ),
    "station_id_resolution": ("true", [("1", "1", 2), ("1b", "1", 2), ("2", "2", 1)]),
    "gold_star_schema": (
        "member_casual = 'member' AND city = 'NY'",
        [
            ("NY", MAY, False, "1", "member", "First St", 1, 1200.0),
            ("NY", JUNE, False, "1", "member", "First St", 1, 1800.0),
        ],
    ),
    "gold_daily_rides_weather": (
        "true",
        [
            ("NY", MAY, 3, 2, 1, 20.0, None, 0.0),
            ("NY", LAST_DAY, 1, 1, 0, None, None, None),
            ("JC", MAY, 1, 1, 0, None, None, 12.0),
        ],
    ),
    "gold_rides_by_weather_band": ("true", [("NY", 20, "dry", 1, 3.0, 1.0)]),
    "gold_weather_monthly": (
        "true",
        [
            (PARK, MAY, 2, 23.0, None, 0.0, 0, 1),
            (NEWARK, MAY, 1, None, None, 12.0, 1, 0),
        ],
    ),
    "gold_hourly_profile": (
        "weekday = 3 AND hour = 8",
        [("NY", 3, 8, 1, 1, 1 / 3, 1.0), ("JC", 3, 8, 1, 0, 1.0, None)],
    ),
    "gold_ridership_cube": (
        "level IN (7, 15)",
        [
            (7, "NY", None, None, None, 3, 1200.0, 1),
            (7, "JC", None, None, None, 1, 300.0, 1),
            (15, None, None, None, None, 4, 975.0, 2),
        ],
    ),
    "gold_top_routes": (
        "true",
        [("NY", "202405", 1, "1", "2", 3, 1.0), ("JC", "202405", 1, "1b", "2", 1, 1.0)],
    ),
    "gold_duration_percentiles": (
        "member_casual = 'casual'",
        [("NY", "202405", "casual", 1, 600.0, 600.0, 600.0, 600.0)],
    ),
    "gold_distance_speed": (
        "city = 'NY'",
        [
            (
                "NY",
                "classic_bike",
                1,
                1,
                KM_PER_HUNDREDTH_DEGREE,
                3 * KM_PER_HUNDREDTH_DEGREE,
            ),
            (
                "NY",
                "electric_bike",
                1,
                1,
                KM_PER_HUNDREDTH_DEGREE,
                6 * KM_PER_HUNDREDTH_DEGREE,
            ),
            (
                "NY",
                "classic_bike",
                0,
                1,
                KM_PER_HUNDREDTH_DEGREE / 10,
                KM_PER_HUNDREDTH_DEGREE / 5,
            ),
        ],
    ),
    "gold_peak_rides_in_progress": (
        "month(day) = 5",
        [("NY", MAY, 2, 2, may_1(8, 5)), ("JC", MAY, 1, 1, may_1(8, 30))],
    ),
    "gold_station_daily_balance": (
        "station_id != '1b'",
        [("1", MAY, 2, 0, -2, 2), ("2", MAY, 0, 3, 3, 0), ("1", LAST_DAY, 1, 0, -1, 1)],
    ),
    "gold_station_monthly_growth": (
        "true",
        [
            ("1", MAY, 3, 0, 0, None, 3, 1),
            ("1b", MAY, 1, 0, 0, None, 1, 2),
            ("1", JUNE, 1, 3, 0, None, 4, 1),
        ],
    ),
    "station_components": ("true", [("1", "1", 2), ("2", "1", 2), ("1b", "1b", 1)]),
    "stream_dedup_rides": (
        "city = 'NY' AND ride_id = 'A'",
        [
            ("NY", *list(INPUT["trips_ny"][row_index].values())[:13])
            for row_index in (0, 2)
        ],
    ),
    "stream_rides_with_weather": (
        "tmax_c IS NULL",
        [
            ("JC", "A", "2024-05-01 08:30:00", None, 12.0),
            ("NY", "D", "2024-06-26 17:00:00", None, None),
            ("NY", None, "soon", None, None),
        ],
    ),
    "stream_hourly_departures": (
        "month(hour_start) = 5",
        [("1", may_1(8), 3, 1), ("1", may_1(9), 1, 0), ("1b", may_1(8), 1, 0)],
    ),
    "stream_station_status": (
        "station_id != '1b'",
        [
            ("1", 5, 0, -5, datetime(2024, 6, 26, 17), "departure", 2),
            ("2", 0, 5, 5, may_1(9), "arrival", 1),
        ],
    ),
    "stream_station_busy_spells": (
        "station_id = '1' AND month(last_at) = 5",
        [("1", may_1(8), may_1(8, 5), 3), ("1", may_1(9), may_1(9), 1)],
    ),
    "stream_weather_upsert": (
        "deliveries > 1 OR q_flag = 'X'",
        [
            (PARK, "20240501", "TMAX", "200", None, SECOND, 2),
            (PARK, "20240502", "TMAX", "999", "X", FIRST, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Yield a comparison future per selected job. Jobs run concurrently because they mostly wait when tables are small."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **INPUT)

    def assert_job_output(name):
        condition, expected_rows = EXPECTED[name]
        assert_same_rows(JOBS[name](spark, data_dir).filter(condition), expected_rows)

    selected_jobs = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(assert_job_output, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_returns_expected_rows(comparisons, name):
    comparisons[name].result()
