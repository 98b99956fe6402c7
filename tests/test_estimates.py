"""Tests that approximate aggregates stay within their error bounds relative to the exact results."""

import math

from spokelake.plans.estimates import sketches
from tests.support.tables import select, trip, write_tables


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT city, source_file, count(*), count(DISTINCT ride_id),
            count(DISTINCT [start_station_id, end_station_id]) FILTER (start_station_id || end_station_id IS NOT NULL)
        FROM raw_trips GROUP BY ROLLUP (city, source_file) HAVING count(*) > 0""",
    )
    estimates = {
        row[:2]: row
        for row in sketches.approx_distinct_by_file(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:2] for row in exact_rows}
    for city, source_file, num_rows, *exact_counts in exact_rows:
        row = estimates[city, source_file]
        assert row.num_rows == num_rows
        for estimate, exact_count in zip(
            (row.approx_rides, row.approx_routes), exact_counts
        ):
            assert abs(estimate - exact_count) <= (
                max(3, 0.05 * exact_count) if exact_count else 0
            )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    durations = dict(
        select(
            data_dir,
            """SELECT start_station_id, list(duration_s ORDER BY duration_s)
            FROM trips WHERE start_station_id IS NOT NULL AND duration_s > 0 GROUP BY ALL""",
        )
    )
    rows = sketches.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (station, len(values)) for station, values in durations.items()
    )
    for station, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n) + 1, n)
            assert (
                durations[station][min_rank - 1]
                <= estimate
                <= durations[station][max_rank - 1]
            )


def assert_frequent_routes(spark, data_dir):
    routes = select(
        data_dir,
        "SELECT start_station_id, end_station_id, count(*) FROM raw_trips GROUP BY ALL",
    )
    exact_counts = {
        (start, end): ride_count
        for start, end, ride_count in routes
        if None not in (start, end)
    }
    expected_total = sum(exact_counts.values())
    rows = sketches.approx_frequent_routes(spark, data_dir).collect()
    reported_routes = {row[:2] for row in rows}
    assert len(reported_routes) == len(rows)
    assert reported_routes >= {
        route
        for route, ride_count in exact_counts.items()
        if ride_count * 1000 >= expected_total
    }
    for start, end, estimate, total_rides in rows:
        assert total_rides == expected_total
        assert (
            abs(estimate - exact_counts[start, end])
            <= 0.0005 * expected_total
            <= exact_counts[start, end]
        )


def test_finds_all_frequent_routes(spark, data_dir):
    assert_frequent_routes(spark, data_dir)


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    end_ids = [
        *(str(number) for number in range(149_776)),
        *["on the limit"] * 150,
        *["too rare"] * 74,
    ]
    assert_frequent_routes(
        spark,
        write_tables(
            tmp_path, trips_ny=(trip(end_station_id=end_id) for end_id in end_ids)
        ),
    )
