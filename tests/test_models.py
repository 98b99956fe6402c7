"""Evaluate the models on held-out rides and check for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from spokelake.plans.models.demand import (
    demand_weather_regression,
    station_demand_forecast,
)
from spokelake.plans.models.rides import ride_duration_model, rider_type_classifier
from spokelake.plans.models.stations import station_usage_clusters
from tests.support.compare import assert_same_rows
from tests.support.tables import select, trip, write_tables

TRAINING_SQL = "FROM rides WHERE start_time < '2025-10-01'"
HOLDOUT_SQL = "FROM rides WHERE start_time >= '2025-10-01'"


def test_regression_matches_least_squares_fit(spark, data_dir):
    city_samples = select(
        data_dir,
        """SELECT city, list([1, tmax / 10, prcp / 10, (isodow(day) > 5)::DOUBLE]), list(ln(rides))
        FROM daily_rides JOIN city_weather USING (city, day) WHERE tmax + prcp IS NOT NULL GROUP BY city""",
    )
    expected = []
    for city, x, y in city_samples:
        coefficients, (ss_residual,), *_ = np.linalg.lstsq(
            np.array(x), np.array(y), rcond=1e-15
        )
        expected.append(
            (
                city,
                len(y),
                *coefficients.tolist(),
                float(1 - ss_residual / len(y) / np.var(y)),
            )
        )
    assert_same_rows(
        demand_weather_regression(spark, data_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("rain", "expected"),
    [
        pytest.param(lambda day: 0, (None,) * 5, id="never any rain"),
        pytest.param(
            lambda day: 3 * day + 1, (None,) * 5, id="rain follows temperature"
        ),
        pytest.param(
            lambda day: day * day,
            (0.0, 0.0, 0.0, 0.0, None),
            id="always the same rides",
        ),
    ],
)
def test_regression_returns_null_for_undefined_estimates(
    spark, tmp_path, rain, expected
):
    days = range(10, 24)
    rides = [trip(str(day), started_at=f"2024-05-{day} 08:00:00") for day in days]
    station = {
        "station_id": "USW00094728",
        "source_file": "2024.csv.gz",
        "load_ts": datetime(2024, 6, 9),
    }
    observations = [
        {
            **station,
            "observation_date": f"202405{day}",
            "element": element,
            "data_value": value,
        }
        for day in days
        for element, value in (("TMAX", str(day)), ("PRCP", str(rain(day))))
    ]
    data_dir = write_tables(tmp_path, trips_ny=rides, weather_year=observations)
    assert_same_rows(
        demand_weather_regression(spark, data_dir), [("NY", len(days), *expected)]
    )


def test_rider_type_is_predicted_for_every_held_out_ride(spark, data_dir):
    result = rider_type_classifier(spark, data_dir)
    label = "CASE rider WHEN 'casual' THEN true WHEN 'member' THEN false END"
    assert_same_rows(
        result.drop("p_casual"),
        select(data_dir, f"SELECT city, ride_id, {label} {HOLDOUT_SQL}"),
    )
    rides = result.toPandas()
    assert rides.p_casual.between(0, 1).all()
    labelled = rides.dropna().astype({"is_casual": bool})
    if len(labelled) >= 1000:
        n_pos = labelled.is_casual.sum()
        n_neg = (~labelled.is_casual).sum()
        auc = (
            labelled.p_casual.rank()[labelled.is_casual].sum() - n_pos * (n_pos + 1) / 2
        ) / (n_pos * n_neg)
        assert auc >= 0.75
        assert labelled.p_casual.mean() == pytest.approx(
            labelled.is_casual.mean(), abs=0.05
        )


def test_duration_is_predicted_for_every_held_out_ride(spark, data_dir):
    location_filter = "AND origin IS NOT NULL AND target IS NOT NULL"
    result = ride_duration_model(spark, data_dir)
    expected = select(
        data_dir, f"SELECT city, ride_id, duration_s {HOLDOUT_SQL} {location_filter}"
    )
    assert_same_rows(result.drop("predicted_s"), expected)
    rides = result.toPandas()
    assert rides.predicted_s.between(0, np.inf, inclusive="neither").all()
    if len(rides) >= 1000:
        ((median,),) = select(
            data_dir, f"SELECT median(duration_s) {TRAINING_SQL} {location_filter}"
        )
        error, naive_error = (
            np.log(pred / rides.actual_s).abs().mean()
            for pred in (rides.predicted_s, median)
        )
        assert error <= 0.75 * naive_error


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = select(
        data_dir,
        """SELECT start_station_id, start_time::DATE, count(DISTINCT ride_id) FROM trips
        WHERE start_station_id || ride_id || start_time IS NOT NULL GROUP BY ALL""",
    )
    departures = {(station, day): n for station, day, n in counts}
    cutoff = date(2026, 2, 1)
    expected = [
        (
            station,
            day,
            departures.get((station, day), 0),
            departures.get((station, cutoff + timedelta(n % 7 - 7)), 0),
        )
        for station in {station for station, day in departures if day < cutoff}
        for n, day in enumerate(cutoff + timedelta(n) for n in range(28))
    ]
    result = station_demand_forecast(spark, data_dir)
    assert_same_rows(result.drop("forecast"), expected)
    daily_demand = result.toPandas()
    assert daily_demand.forecast.between(0, np.inf, inclusive="left").all()
    if daily_demand.actual.sum() >= 300:
        log_demand = np.log1p(daily_demand[["actual", "forecast", "naive"]])
        error, naive_error = (
            np.linalg.norm(pred - log_demand.actual)
            for pred in (log_demand.forecast, log_demand.naive)
        )
        assert error <= 0.95 * naive_error
        assert 0.5 <= daily_demand.forecast.sum() / daily_demand.actual.sum() <= 2


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(spark, data_dir):
    hours = select(
        data_dir,
        """SELECT start_station_id, list(hour(start_time)) FROM trips
        WHERE start_station_id || start_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 50 ORDER BY 1""",
    )
    counts = np.array(
        [np.bincount(station_hours, minlength=24) for _, station_hours in hours]
    )
    rows = sorted(station_usage_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (station, n.sum(), n.argmax()) for (station, _), n in zip(hours, counts)
    ]
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) <= {0, 1, 2}
    if len(rows) >= 50:
        assert set(clusters) == {0, 1, 2}
        profiles = counts / counts.sum(axis=1, keepdims=True)
        distances = np.array(
            [
                ((profiles - profiles[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(3)
            ]
        )
        assigned_distances = distances[clusters, np.arange(len(rows))]
        assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.98
        assert (
            assigned_distances.sum()
            <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_identical_station_profiles_form_one_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips_ny=[trip(start_station_id=station) for station in "12" * 50]
    )
    assert_same_rows(
        station_usage_clusters(spark, data_dir), [("1", 50, 8, 0), ("2", 50, 8, 0)]
    )


@pytest.mark.parametrize(
    ("job", "prediction", "column", "outcomes"),
    [
        (rider_type_classifier, "p_casual", "member_casual", ["member", "casual"]),
        (
            ride_duration_model,
            "predicted_s",
            "ended_at",
            ["2026-02-03 08:05:00", "2026-02-03 09:00:00"],
        ),
        (station_demand_forecast, "forecast", "start_station_id", ["1", "9"]),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, job, prediction, column, outcomes
):
    train_rides = [
        trip(
            str(n),
            started_at=f"2025-09-{n} 08:00:00",
            ended_at=f"2025-09-{n} 08:{n}:00",
            member_casual=rider,
        )
        for n, rider in enumerate(["member", "member", "casual"] * 6, start=10)
    ]
    holdout = trip(
        "new", started_at="2026-02-03 08:00:00", ended_at="2026-02-03 08:20:00"
    )
    first_result, second_result = (
        job(
            spark,
            write_tables(
                tmp_path / str(i), trips_ny=[*train_rides, holdout | {column: outcome}]
            ),
        ).select(prediction)
        for i, outcome in enumerate(outcomes)
    )
    assert not first_result.isEmpty()
    assert_same_rows(first_result, second_result.collect(), tolerance=1e-6)
