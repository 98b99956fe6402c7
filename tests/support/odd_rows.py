"""Generators for small tables dominated by edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from small pools so that ties, duplicates and boundary cases are frequent. The data is
skewed: one ride id, one station and one weather key each account for a large share of their table.
"""

from __future__ import annotations

import codecs
from datetime import date, datetime, timedelta
from random import Random

from spokelake.schemas import RIDE_FIELDS, WEATHER_FIELDS
from tests.support.tables import make_gzip, make_upload, make_zip

BAD_TIMES = (
    None,
    "",
    "n/a",
    "2024-05-01",
    "2024-05-01T08:00:00",
    "2024-05-01 08:00",
    "2024-05-01 08:00:00.",
    "2024-05-01 08:00:00.1234567",
    "2024-05-01 08:00:00Z",
    "2024-05-01 08:00:00\n",
    " 2024-05-01 08:00:00",
    "2024-5-1 08:00:00",
    "2024-02-30 08:00:00",
    "2025-02-29 08:00:00",
    "1900-02-29 08:00:00",
    "2024-13-01 08:00:00",
    "2024-05-00 08:00:00",
    "2024-05-01 24:00:00",
    "2024-05-01 08:60:00",
    "2024-05-01 23:59:60",
    "1899-12-31 23:59:59",
    "2100-01-01 00:00:00",
    "2024-05-0\N{ARABIC-INDIC DIGIT ONE} 08:00:00",
)
BAD_COORDINATES = (
    None,
    "",
    " 40.7",
    "40.7 ",
    "40.7\n",
    "40.",
    ".7",
    "-.7",
    "+40.7",
    "4e1",
    "4d",
    "NaN",
    "40,7",
    "180.1",
)
BAD_DATES = (
    None,
    "",
    "2024",
    "202",
    "2025x",
    "20240230",
    "2024-03-01",
    " 20240301",
    "18991231",
    "21000101",
    "DATE",
)
BAD_VALUES = (
    None,
    "",
    "-9999",
    "-09999",
    "1.5",
    "+1",
    " 1",
    "1\n",
    "1234567890",
    "-",
    "x",
)

_NAMES = (
    None,
    "",
    " ",
    " Elm St",
    "Elm St",
    'The "Dock", Pier 1',
    "Two\nLines",
    "Caf\ufffd",
    "\uff5e",
    "\U0001f6b2",
)
_BIKE_TYPES = (
    "classic_bike",
    "electric_bike",
    "docked_bike",
    " Electric_Bike ",
    "electric_bike\t",
    "É",
    " ",
    "",
    None,
)
_RIDER_TYPES = (
    "member",
    "member",
    "casual",
    "casual",
    " Member",
    "CASUAL ",
    "guest",
    " ",
    None,
)
# Locations in the city, on both sides of the antimeridian, and at the pole.
_COORDINATES = (
    (40.7, -74.0),
    (40.7003, -74.0),
    (40.702, -74.0),
    (40.75, -73.9),
    (5.0, 179.9999),
    (5.0, -179.9999),
    (90, 0),
)
_STATIONS = (
    *(f"{number}.01" for number in range(12)),
    " 1.01",
    "1.010",
    "JC1",
    "jc1",
    "",
    "\uff5e",
    "\U0001f6b2",
)
_DAYS = (
    *(datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(10)),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
    datetime(2024, 11, 3),
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 9, 30),
    datetime(2025, 10, 1),
    datetime(2026, 1, 31),
    datetime(2026, 2, 1),
)
_LOAD_TIMES = (
    datetime(2023, 12, 1),
    datetime(2024, 1, 7, 4),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 4, 0, 0, 1),
    datetime(2024, 3, 31, 23, 59, 59, 999999),
    datetime(2024, 4, 1),
    datetime(2025, 6, 1),
    datetime(2026, 4, 12, 4),
    datetime(2026, 4, 12, 4, 0, 1),
)
_UPLOAD_TIMES = (
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 15),
    datetime(2025, 6, 15, 3),
    datetime(2025, 6, 20),
    datetime(2026, 4, 6),
    datetime(2026, 4, 12, 9),
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    ny_files = [
        f"{month}-bikeshare-tripdata.zip"
        for month in ("202401", "202402", "202413", "202312", "202602")
    ]
    jc_files = [
        f"JC-{month}-bikeshare-tripdata.csv.gz"
        for month in ("202401", "202510", "000001")
    ]
    uploads = _generate_uploads(rng)
    return {
        "trips_ny": _with_duplicates(
            rng, _generate_trips(rng, 700, [*ny_files, "20", ""])
        ),
        "trips_jc": _with_duplicates(
            rng, _generate_trips(rng, 300, [*jc_files, "JC", ny_files[0]])
        ),
        "weather_year": _with_duplicates(rng, _generate_weather(rng, 2500)),
        "weather_station": _with_duplicates(rng, _generate_weather(rng, 600)),
        "stage_files": uploads,
        "bucket_listing": _with_duplicates(rng, _generate_bucket_listing(rng)),
        "load_history": _with_duplicates(
            rng, _generate_load_history(rng, [upload["path"] for upload in uploads])
        ),
        "load_log": _with_duplicates(rng, _generate_run_log(rng)),
        "task_runs": _generate_task_runs(rng),
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: tuple, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    text = timestamp.isoformat(sep=" ")
    return _maybe_edge_case(
        rng,
        text.rstrip("0") if timestamp.microsecond else text + rng.choice(("", ".0")),
        BAD_TIMES,
        0.06,
    )


def _generate_trip_endpoint(rng: Random, prefix: str) -> dict:
    station_idx = _maybe_edge_case(rng, rng.randrange(len(_STATIONS)), (0,), 1 / 3)
    lat, lng = (
        f"{degrees - rng.choice((0, 0, 0, 1e-5, 2e-3)):.5f}"
        for degrees in _COORDINATES[station_idx % len(_COORDINATES)]
    )
    lat, lng = _maybe_edge_case(
        rng,
        (lat, lng),
        (("0", "-0.0"), ("0", "1"), ("-90", "-180"), ("90.001", "1")),
        0.05,
    )
    return {
        f"{prefix}_station_id": _maybe_edge_case(
            rng, _STATIONS[station_idx], (None, None, f"rare {rng.randrange(9)}"), 0.2
        ),
        f"{prefix}_station_name": _maybe_edge_case(
            rng, f"Street {station_idx % 2}", _NAMES, 0.6
        ),
        f"{prefix}_lat": _maybe_edge_case(rng, lat, BAD_COORDINATES, 0.05),
        f"{prefix}_lng": _maybe_edge_case(rng, lng, BAD_COORDINATES, 0.05),
    }


def _generate_trips(rng: Random, count: int, source_files: list[str]) -> list[dict]:
    rows = []
    for _ in range(count):
        offset_minutes = rng.choice((0, 0, 30, 60, 61, 90, 119, 150, 180, 1410, 1439))
        started_at = rng.choice(_DAYS) + timedelta(
            minutes=offset_minutes, microseconds=_maybe_edge_case(rng, 0, (1, 500_000))
        )
        duration_s = rng.choice(
            (-60, 0, 1e-6, 60, 60.25, 1800, 1800, 3600, 86400, 86400.000001, 9 * 86400)
        )
        row = {
            "ride_id": _maybe_edge_case(
                rng,
                f"R{rng.randrange(count)}",
                ("HOT",) * 9 + (None, "", " R1", "r1"),
                0.4,
            ),
            "rideable_type": rng.choice(_BIKE_TYPES),
            "started_at": _generate_timestamp_string(rng, started_at),
            "ended_at": _generate_timestamp_string(
                rng, started_at + timedelta(seconds=duration_s)
            ),
            **_generate_trip_endpoint(rng, "start"),
            **_generate_trip_endpoint(rng, "end"),
            "member_casual": rng.choice(_RIDER_TYPES),
            "source_file": rng.choice(source_files),
            "load_ts": rng.choice(_LOAD_TIMES),
        }
        rows.append(row)
        if rng.random() < 0.4:
            changed_columns = rng.sample(list(row)[1:], rng.choice((1, 2)))
            rows.append(
                {
                    **row,
                    **{column: rng.choice(rows)[column] for column in changed_columns},
                }
            )
    return [
        *rows,
        {**rows[0], **dict(zip(RIDE_FIELDS, RIDE_FIELDS))},
        {**rows[0], **dict.fromkeys(RIDE_FIELDS)},
    ]


def _generate_weather(rng: Random, count: int) -> list[dict]:
    days = [
        *_DAYS,
        *(date(2024, 2, 20) + timedelta(days=n) for n in range(16)),
        date(2023, 12, 24),
        date(2027, 1, 1),
    ]
    stations = ("USW00094728", "USW00094728", "USW00014734", "USW00094789", f"X{count}")
    elements = (
        "TMAX",
        "TMAX",
        "TMIN",
        "PRCP",
        "PRCP",
        "PRCP",
        "SNOW",
        "SNWD",
        "AWND",
        "WT01",
    )
    rows = [
        {
            "station_id": _maybe_edge_case(
                rng, rng.choice(stations), (None, "", "usw00094728", "USW00094728 ")
            ),
            "observation_date": _maybe_edge_case(
                rng, f"{rng.choice(days):%Y%m%d}", BAD_DATES
            ),
            "element": _maybe_edge_case(
                rng, rng.choice(elements), (None, "tmax", " PRCP")
            ),
            "data_value": _maybe_edge_case(
                rng,
                rng.choice(
                    ("0", "0", "0", "-0", "-1", "-50", "49", "50", "099", "100", "251")
                ),
                (*BAD_VALUES, "999999999", "-999999999"),
            ),
            "m_flag": _maybe_edge_case(rng, None, ("T", "T", "t"), 0.3),
            "q_flag": _maybe_edge_case(rng, None, ("X", "", "I")),
            "s_flag": "W",
            "obs_time": rng.choice((None, "0700")),
            "source_file": rng.choice(("2024.csv.gz", "2025.csv.gz")),
            "load_ts": rng.choice(_LOAD_TIMES[:3]),
        }
        for _ in range(count)
    ]
    hot_key = {
        "station_id": "USW00094728",
        "observation_date": "20240101",
        "element": "TMAX",
    }
    header = dict(zip(WEATHER_FIELDS, ("ID", "DATE", "ELEMENT", "DATA_VALUE")))
    return [
        *rows,
        *({**row, **hot_key} for row in rows[: count // 2]),
        {**rows[0], **header},
    ]


def generate_edge_case_csv(rng: Random, num_records: int) -> bytes:
    """Generate CSV bytes drawn from every kind of field, record and line ending the dialect defines."""
    fields = (
        *(
            b"",
            b"a",
            b" b ",
            b"NULL",
            b"null",
            b"\\N",
            b"back\\slash",
            b'in"side',
            b' "padded"',
            b'end"',
        ),
        *(b'""', b'"NULL"', b'"\\N"', b'"a,b"', b'"say ""hi"""', b'""""'),
        *(b'"two\nlines"', b'"two\r\n\r\nmore"', b'"\\"'),
        *(
            b"\xff\xfebad",
            b"cut\xe2\x82",
            "\u2028\x85\x0b\x00".encode(),
            codecs.BOM_UTF8,
            b"#",
            b"ID",
            b"ride_id",
        ),
    )
    long_fields = (
        b"x" * 256,
        b"x" * 257,
        "\U0001f6b2".encode() * 256,
        b'"' + b'""' * 256 + b'"',
        b"\xff" * 257,
    )
    records = (
        b",".join(
            _maybe_edge_case(rng, rng.choice(fields), long_fields, 0.02)
            for _ in range(num_fields)
        )
        for num_fields in rng.choices((0, 1, 2, 8, 9, 13, 13, 14, 20), k=num_records)
    )
    content = b"".join(
        record + rng.choice((b"\n", b"\n", b"\r\n")) for record in records
    )
    return content + rng.choice(
        (b"", b"", b"last", b'"last"', b"a,", b'a,"open\nb,c\n', b'"', b'"open""')
    )


def _generate_compressed_csv(rng: Random, compression: str) -> bytes:
    def generate_csv() -> bytes:
        header_choices = (
            b"",
            b"# note",
            b"ride_id,x",
            b"ID,DATE",
            b"id,lost",
            b"R1,lost\xff",
            b'odd " quote',
        )
        header_lines = rng.choices(header_choices, k=3)
        body = generate_edge_case_csv(rng, rng.choice((0, 1, 12)))
        return _maybe_edge_case(rng, b"", (codecs.BOM_UTF8,), 0.3) + rng.choice(
            (b"\n", b"\r\n")
        ).join([*header_lines, body])

    if compression == "gzip":
        multi_member_gzip = make_gzip(b"header\na\n") + make_gzip(b"b")
        content = _maybe_edge_case(
            rng,
            make_gzip(generate_csv()),
            (make_gzip(b""), make_gzip(b"header"), multi_member_gzip),
        )
    else:
        names = (
            "__MACOSX/._a.csv",
            "notes.txt",
            "folder/",
            "folder/A.CSV",
            "b.csv",
            "b.csv",
            "café.csv",
            "c.csv.zip",
        )
        content = make_zip(
            *(
                (name, generate_csv())
                for name in rng.sample(names, rng.choice((0, 1, 2, 3, 4, 5)))
            )
        )
    return _maybe_edge_case(
        rng,
        content,
        (b"", b"plain text", content[:-5], content[: len(content) // 2]),
        0.15,
    )


def _generate_uploads(rng: Random) -> list[dict]:
    file_names_by_stage = {
        "trips": [
            *(
                f"{month}-bikeshare-tripdata.zip"
                for month in ("202312", "202401", "202402", "202413", "202602")
            ),
            *(
                f"JC-{month}-bikeshare-tripdata{suffix}.zip"
                for month in (202312, 202401, 202604)
                for suffix in ("", ".csv")
            ),
            *(
                f"202403-bikeshare-tripdata{suffix}"
                for suffix in (".ZIP", ".csv.zip", "_zip", ".zip\n")
            ),
        ],
        "landing": [
            *(
                f"JC-{month}-bikeshare-tripdata.csv.gz"
                for month in ("202312", "202401", "202510")
            ),
            "copy of JC-202402-bikeshare-tripdata.csv.gz",
            "202401-bikeshare-tripdata.zip",
        ],
        "weather_year": [
            "2023.csv.gz",
            "2024.csv.gz",
            "x2025.csv.gz",
            "2026.csv.gz.bak",
        ],
        "weather_station": ["USW00094728.csv.gz", "2024.csv.gz"],
    }
    uploads = []
    for stage, file_names in file_names_by_stage.items():
        for path in (
            folder + name
            for folder in ("", "a/", "a/b=c [%20]/")
            for name in file_names
        ):
            content = None
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                if content is None or rng.random() < 0.6:
                    content = _generate_compressed_csv(
                        rng, "zip" if stage == "trips" else "gzip"
                    )
                uploads.append(
                    make_upload(stage, path, content, rng.choice(_UPLOAD_TIMES))
                )
    return uploads


def _generate_bucket_listing(rng: Random) -> list[dict]:
    folders = (
        "by_year",
        "by-year",
        "by_station",
        "BY_YEAR",
        "byyear",
        "by_station/by year",
    )
    file_names = (
        "2023.csv.gz",
        "2024.csv.gz",
        "2025_csv_gz",
        "2026.csv.gz.bak",
        "USW00094728.csv.gz",
        "USW00014734_csv.gz",
    )
    sizes = (
        None,
        "n/a",
        "-1",
        "1e3",
        " 1",
        "0.5",
        "0.25",
        "0.1234567",
        "7",
        "9" * 15,
        "9" * 16,
    )
    return [
        {
            "name_stage": f"bucket/{rng.choice(folders)}/{rng.choice(file_names)}",
            "size": rng.choice(sizes),
            "listed_stage": rng.choice(("weather_year", "weather_station")),
        }
        for _ in range(200)
    ]


def _generate_load_history(rng: Random, paths: list[str]) -> list[dict]:
    tables = (
        "BRONZE.TRIPS_NY",
        "bronze.trips_ny",
        "Bronze.Trips_JC",
        "BRONZE.WEATHER_YEAR",
        "BRONZE.TRIPS_NY ",
        "X",
    )
    return [
        {
            "table_name": rng.choice(tables),
            "file_name": rng.choice(paths),
            "status": rng.choice(
                (
                    "LOADED",
                    "PARTIALLY_LOADED",
                    "LOAD_FAILED",
                    "LOAD_FAILED",
                    "LOAD_SKIPPED",
                )
            ),
            "row_count": rng.choice((None, 0, 1, 40)),
            "error_count": rng.choice((None, 0, 3)),
            "first_error_message": rng.choice(
                (None, None, "open quote", f"{rng.randrange(999)} too long")
            ),
            "last_load_time": rng.choice(
                (*_UPLOAD_TIMES, datetime(2026, 4, 5, 23, 59, 59), datetime(2027, 1, 1))
            ),
        }
        for _ in range(400)
    ]


def _generate_run_log(rng: Random) -> list[dict]:
    return [
        {
            "run_ts": _maybe_edge_case(rng, rng.choice(_LOAD_TIMES[:3]), (None,), 0.05),
            **{
                column: rng.choice(_NAMES[:2] + _NAMES[-2:])
                for column in ("task_name", "outcome", "details")
            },
        }
        for _ in range(80)
    ]


def _generate_task_runs(rng: Random) -> list[dict]:
    states = (
        "FAILED",
        "FAILED",
        "FAILED",
        "SUCCEEDED",
        "SUCCEEDED",
        "SKIPPED",
        "failed",
        "EXECUTING",
    )
    return [
        {
            "run_id": run_id,
            "name": name,
            "attempt": attempt,
            "database_name": rng.choice(("A", "A", "a")),
            "state": rng.choice(states),
            "scheduled_time": rng.choice(_DAYS[:8])
            + timedelta(hours=rng.choice((0, 3, 3, 23))),
            "completed_time": rng.choice((None, _DAYS[9])),
        }
        for run_id in range(150)
        for name in rng.sample(
            ("TSK_BRONZE_TRIPS", "tsk_bronze_trips", "PURGE", "TS\N{KELVIN SIGN}"), 2
        )
        for attempt in range(1, rng.choice((2, 2, 4)))
    ]
