"""Explicit table schemas. Schema inference is never used, and raw fields are always strings."""

from __future__ import annotations

from collections.abc import Iterable

# Fields of the source files, in file order.
RIDE_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
WEATHER_FIELDS = (
    "station_id",
    "observation_date",
    "element",
    "data_value",
    "m_flag",
    "q_flag",
    "s_flag",
    "obs_time",
)
# Maps field names to source file header names where they differ.
HEADER_NAMES = {"station_id": "ID", "observation_date": "DATE"}

BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")
RIDER_TYPES = ("member", "casual")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


LINEAGE_SCHEMA = "source_file string, load_ts timestamp_ntz"
TRIPS_SCHEMA = f"{build_string_schema(RIDE_FIELDS)}, {LINEAGE_SCHEMA}"
WEATHER_SCHEMA = f"{build_string_schema(WEATHER_FIELDS)}, {LINEAGE_SCHEMA}"
UPLOADS_SCHEMA = "file_id bigint, stage string, path string, modified_at timestamp_ntz, content binary"
BUCKET_LISTING_SCHEMA = build_string_schema(
    ("name_stage", "size", "md5_", "last_modify", "listed_stage")
)
LOAD_HISTORY_SCHEMA = (
    "table_name string, file_name string, status string, row_count bigint, row_parsed bigint, "
    "error_count bigint, first_error_message string, last_load_time timestamp_ntz"
)
RUN_LOG_SCHEMA = (
    "run_ts timestamp_ntz, task_name string, outcome string, details string"
)
TASK_RUNS_SCHEMA = (
    "run_id bigint, name string, attempt int, database_name string, state string, "
    "scheduled_time timestamp_ntz, completed_time timestamp_ntz, error_message string"
)

SILVER_TRIPS = (
    "city string, ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "duration_s double, start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, source_file string"
)
SILVER_OBSERVATIONS_SCHEMA = "station_id string, observation_date date, element string, value int, is_trace boolean, load_ts timestamp_ntz"

# Schemas of the jobs' input tables, keyed by table name.
TABLE_SCHEMAS = {
    "trips_ny": TRIPS_SCHEMA,
    "trips_jc": TRIPS_SCHEMA,
    "weather_year": WEATHER_SCHEMA,
    "weather_station": WEATHER_SCHEMA,
    "stage_files": UPLOADS_SCHEMA,
    "bucket_listing": BUCKET_LISTING_SCHEMA,
    "load_history": LOAD_HISTORY_SCHEMA,
    "load_log": RUN_LOG_SCHEMA,
    "task_runs": TASK_RUNS_SCHEMA,
}
