"""End-to-end CLI tests, from source files to published tables."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq

from spokelake.cli import build_parser, main
from spokelake.functions.calendar import utc_now
from tests.support.tables import (
    make_ny_upload,
    write_upload_files,
    make_upload,
    make_weather_upload,
    make_zip,
)

RIDE_TEMPLATE = "{},classic_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,First St,1,Second St,2,40.7,-74,40.71,-74,member"


def test_builds_gold_table_from_source_files(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    bucket_dir = tmp_path / "bucket"
    output_dir = tmp_path / "result"
    jc_archive = make_zip(
        ("JC-202401-bikeshare-tripdata.csv", f"ride_id\n{RIDE_TEMPLATE.format('C')}")
    )
    write_upload_files(
        bucket_dir,
        make_ny_upload("202401", RIDE_TEMPLATE.format("A"), RIDE_TEMPLATE.format("B")),
        make_upload("trips", "JC-202401-bikeshare-tripdata.zip", jc_archive),
        make_weather_upload(2024, "USW00094728,20240105,TMAX,56"),
    )
    stage_args = [
        "--stage",
        "trips",
        str(bucket_dir / "trips"),
        "--stage",
        "weather_year",
        str(bucket_dir / "weather_year"),
    ]
    main(["set-up", lake_dir])
    for expected_count in (1, 0):
        main(["land", lake_dir, "--last-month", "202402", *stage_args])
        main(["refresh", lake_dir, *stage_args])
        assert (
            f"trips_jc: {expected_count} rows loaded from {expected_count} files"
            in capsys.readouterr().out
        )
    main(
        [
            "run",
            "pending_files",
            lake_dir,
            *stage_args,
            "--output",
            str(tmp_path / "pending"),
        ]
    )
    assert pq.read_table(tmp_path / "pending").num_rows == 0
    main(["run", "bronze_freshness", lake_dir, "--output", str(tmp_path / "freshness")])
    assert set(pq.read_table(tmp_path / "freshness")["days_since"].to_pylist()) <= {
        0,
        1,
    }
    main(["health", lake_dir, "--output", str(tmp_path / "health")])
    assert sorted(pq.read_table(tmp_path / "health")["table_rows"].to_pylist()) == [
        1,
        1,
        2,
    ]
    main(["run", "gold_daily_rides_weather", lake_dir, "--lake-dir", lake_dir])
    query = "SELECT city, rides, tmax_c FROM gold_daily_rides_weather ORDER BY city"
    main(["sql", lake_dir, query, "--output", str(output_dir)])
    assert pq.read_table(output_dir).to_pydict() == {
        "city": ["JC", "NY"],
        "rides": [1, 2],
        "tmax_c": [None, 5.6],
    }


def test_parses_job_parameters_as_typed_options():
    def parse_run_args(job, *options):
        return build_parser().parse_args(["run", job, "data", *options])

    assert parse_run_args(
        "verify_bronze_report", "--as-of", "2026-05-01"
    ).as_of == datetime(2026, 5, 1)
    assert parse_run_args("weather_layout_diff", "--years", "2024", "2025").years == [
        2024,
        2025,
    ]
    assert utc_now() - parse_run_args("copy_history_last_week").as_of < timedelta(
        minutes=1
    )
    assert parse_run_args("missing_months").last_month == f"{utc_now():%Y%m}"
    assert parse_run_args("snap_dockless_ends").radius_m == 250
