"""Test the query plan optimizations that jobs rely on and the row order of sorted reports."""

import pytest

from spokelake.jobs import JOBS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_counts_read_only_grouping_columns(plan_of):
    assert (
        plan_of("monthly_trips_by_city").count("ReadSchema: struct<source_file:string>")
        == 2
    )
    assert plan_of("table_counts_with_total").count("ReadSchema: struct<>") == 3


@pytest.mark.parametrize(
    "name", ["file_pattern_match", "pending_files", "resolve_month_files"]
)
def test_file_name_reports_prune_content_column(plan_of, name):
    assert "content" not in plan_of(name)


def test_filters_are_pushed_down(plan_of):
    assert "PushedFilters: [In(station_id" in plan_of("weather_elements")
    assert "GreaterThanOrEqual(last_load_time" in plan_of("copy_history_last_week")


@pytest.mark.parametrize(
    "name", ["gold_hourly_profile", "gold_distance_speed", "gold_top_routes"]
)
def test_partial_group_limit_is_applied_before_shuffle(plan_of, name):
    assert ", Partial\n" in plan_of(name)


@pytest.mark.parametrize("name", ["run_log_latest", "task_history_latest"])
def test_latest_entry_reports_avoid_global_sort(plan_of, name):
    assert "Exchange" not in plan_of(name)


SORT_KEYS = {
    "rows_per_file": lambda row: (row.city, row.source_file),
    "bike_type_distribution": lambda row: (row.city, -row.n),
    "monthly_trips_by_city": lambda row: row.yyyymm,
    "weather_elements": lambda row: -row.num_obs,
    "weather_obs_by_station_year": lambda row: (
        row.station_id is None,
        row.station_id,
        row.yyyy,
    ),
    "stage_size_by_layout": lambda row: -row.total_mb,
    "copy_history_last_week": lambda row: -row.last_load_time.timestamp(),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted(spark, odd_dir, name):
    rows = JOBS[name](spark, odd_dir).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=SORT_KEYS[name])
