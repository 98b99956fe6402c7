"""End-to-end tests: an initial run through all layers, then a second run that propagates replaced files."""

from datetime import date, datetime

from spokelake.plans.whole_lake import RUN_TIMES, refresh_lake_to_gold
from spokelake.sources.feeds import FEEDS
from tests.support import plain_loader as plain
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_gzip,
    make_jc_upload,
    make_ny_upload,
    select,
    table_rows,
    make_upload,
    make_weather_upload,
    write_tables,
    make_zip,
)

RUNS = datetime(2024, 6, 2, 3), datetime(2024, 8, 4, 3)
BETWEEN_RUNS = datetime(2024, 7, 1)
DAILY_RIDES_SQL = """
SELECT city, day, rides, tmax / 10, prcp / 10
FROM (SELECT city, start_time::DATE AS day, count(*) AS rides FROM rides GROUP BY ALL)
LEFT JOIN city_weather USING (city, day)
"""


def make_ride(ride_id, day, end_time="08:10"):
    return f"{ride_id},classic_bike,2024-01-{day:02} 08:00:00,2024-01-{day:02} {end_time}:00"


def make_jc_archive(month, *records, at=datetime(2024, 6, 1)):
    entry = f"JC-{month}-bikeshare-tripdata.csv", "\n".join(("ride_id", *records))
    return make_upload(
        "trips", f"a/JC-{month}-bikeshare-tripdata.zip", make_zip(entry), at
    )


def test_replaced_files_propagate_to_gold_table(spark, lake, tmp_path):
    uploads = [
        make_ny_upload(
            "202401",
            make_ride("A", 5),
            make_ride("B", 5),
            make_ride("backwards", 5, "07:00"),
        ),
        make_ny_upload(
            "202401",
            make_ride("A", 5),
            make_ride("B", 5),
            make_ride("backwards", 5, "07:00"),
            at=BETWEEN_RUNS,
        ),
        make_jc_archive("202401", make_ride("C", 5), make_ride("withdrawn", 6)),
        make_jc_archive("202401", make_ride("C", 5), at=BETWEEN_RUNS),
        make_jc_archive("202407", make_ride("filed late", 7)),
        make_jc_upload("202402", make_ride("not landed by this lake", 8)),
        make_weather_upload(
            2024, "USW00094728,20240105,TMAX,56", "USW00014734,20240105,PRCP,3"
        ),
        make_weather_upload(2024, "USW00094728,20240105,TMAX,41", at=BETWEEN_RUNS),
    ]
    result_df = refresh_lake_to_gold(
        spark, write_tables(tmp_path, stage_files=uploads), lake.root, RUNS
    )
    assert_same_rows(
        result_df,
        [
            (1, "NY", date(2024, 1, 5), 2, 5.6, None),
            (1, "JC", date(2024, 1, 5), 1, None, 0.3),
            (1, "JC", date(2024, 1, 6), 1, None, None),
            (2, "NY", date(2024, 1, 5), 2, 4.1, None),
            (2, "JC", date(2024, 1, 5), 1, None, None),
            (2, "JC", date(2024, 1, 7), 1, None, None),
        ],
    )
    for table, run_time in (("trips_ny", RUNS[0]), ("trips_jc", RUNS[1])):
        assert_same_rows(lake.read(table).select("load_ts").distinct(), [(run_time,)])
    expected_tasks = [
        "LAND_TRIPS_JC",
        "LOAD_TRIPS_NY",
        "LOAD_TRIPS_JC",
        "LOAD_WEATHER_YEAR",
    ]
    expected_tasks += ["SILVER_TRIPS", "SILVER_WEATHER_DAILY", "GOLD_DAILY_RIDES"]
    assert [
        row.task_name for row in lake.read("load_log").orderBy("run_ts").collect()
    ] == 2 * expected_tasks


def test_all_layers_run_on_cluster_with_shared_mount(cluster, tmp_path):
    uploads = [
        make_jc_archive("202401", make_ride("A", 5)),
        make_weather_upload(2024, "USW00014734,20240105,PRCP,3"),
    ]
    result_df = refresh_lake_to_gold(
        cluster, write_tables(tmp_path, stage_files=uploads), run_times=RUNS[:1]
    )
    assert_same_rows(result_df, [(1, "JC", date(2024, 1, 5), 1, None, 0.3)])


def reference_landed_files(uploads, run_time):
    archives = {
        path.rpartition("/")[::2]: upload
        for path, upload in plain.get_latest_uploads(uploads, "trips", run_time).items()
    }
    months = [
        f"{year}{month:02}" for year in (2024, 2025, 2026) for month in range(1, 13)
    ]
    for folder in dict(archives.keys()):
        for month in months[: months.index(f"{run_time:%Y%m}") + 1]:
            candidate_names = (
                f"JC-{month}-bikeshare-tripdata{suffix}"
                for suffix in (".csv.zip", ".zip")
            )
            archive = next(
                (
                    archives[folder, name]
                    for name in candidate_names
                    if (folder, name) in archives
                ),
                None,
            )
            for member, data in [
                entry
                for entry in (plain.decompress_entries(archive) if archive else ())
                if plain.holds_csv(entry[0])
            ][:1]:
                yield make_upload(
                    "landing",
                    f"{folder}/{plain.get_file_name(member)}.gz",
                    make_gzip(data),
                    run_time,
                )


def test_sample_results_match_reference_implementation(spark, sample_dir, tmp_path):
    uploads = [
        upload
        for upload in table_rows(sample_dir, "stage_files")
        if upload["stage"] != "landing"
    ]
    last_attempted_content = {}
    bronze_rows = {feed.table: {} for feed in FEEDS}
    expected = []
    for run_no, run_time in enumerate(RUN_TIMES, start=1):
        uploads = [*uploads, *reference_landed_files(uploads, run_time)]
        new_row_count = 0
        for feed in FEEDS:
            should_load = feed.table != "weather_year" or new_row_count
            for path, upload in plain.get_feed_uploads(
                uploads if should_load else [], feed.table, run_time
            ).items():
                if last_attempted_content.get(path) != upload["content"]:
                    lineage = {
                        "source_file": plain.get_file_name(path),
                        "load_ts": run_time,
                    }
                    records = plain.parse(upload, feed.table).accepted
                    bronze_rows[feed.table][path] = [
                        dict(zip(feed.format.fields, record)) | lineage
                        for record in records
                    ]
                    last_attempted_content[path], new_row_count = upload[
                        "content"
                    ], new_row_count + len(records)
        bronze_dir = write_tables(
            tmp_path / str(run_no),
            **{
                table: sum(rows_by_path.values(), [])
                for table, rows_by_path in bronze_rows.items()
            },
        )
        expected += [(run_no, *row) for row in select(bronze_dir, DAILY_RIDES_SQL)]
    assert_same_rows(refresh_lake_to_gold(spark, sample_dir), expected)
