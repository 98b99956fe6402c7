"""Test the station network jobs against single-machine reference implementations."""

import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokelake.plans.network import stations
from tests.support.compare import assert_same_rows
from tests.support.tables import select, trip, write_tables

EDGES_SQL = """
SELECT {}, {}, count(DISTINCT ride_id)
FROM (SELECT ride_id, start_station_id AS a, end_station_id AS b FROM raw_trips)
WHERE ride_id || a || b IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def line_dir(tmp_path_factory):
    """Write trips forming a long directed path, the worst case for algorithms that advance one hop per iteration."""
    edges = [(i, i + 1) for i in range(25)] * 2
    rides = (
        trip(str(n), start_station_id=f"s{a}", end_station_id=f"s{b}")
        for n, (a, b) in enumerate(edges)
    )
    return write_tables(tmp_path_factory.mktemp("line"), trips_ny=rides)


@pytest.fixture(params=["sample", "odd", "empty", "line"])
def network_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_flow_rank_matches_exact_pagerank(spark, network_dir):
    edges = [
        (a, b, weight)
        for a, b, weight in select(network_dir, EDGES_SQL.format("a", "b"))
        if a != b
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weight
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = out_weights / out_weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15) / len(nodes),
    )
    expected = zip(
        nodes,
        scores.tolist(),
        *(np.count_nonzero(weights, axis=axis).tolist() for axis in (1, 0)),
    )
    assert_same_rows(
        stations.station_flow_rank(spark, network_dir), expected, tolerance=1e-3
    )


def test_travel_times_match_dijkstra(spark, network_dir):
    routes = select(
        network_dir,
        """SELECT start_station_id, end_station_id, median(duration_s), count(*)
        FROM rides WHERE start_station_id <> end_station_id GROUP BY ALL""",
    )
    departures = Counter()
    out_edges = defaultdict(list)
    for a, b, seconds, num_rides in routes:
        departures[a] += num_rides
        out_edges[a].append((seconds, b))
    origin = min(
        departures, key=lambda station: (-departures[station], station), default=None
    )
    costs, frontier = {}, [(0.0, origin)]
    while frontier:
        seconds, station = heapq.heappop(frontier)
        if station not in costs:
            costs[station] = seconds
            for edge_seconds, neighbour in out_edges[station]:
                heapq.heappush(frontier, (seconds + edge_seconds, neighbour))
    expected = [
        (station, origin, costs.get(station))
        for station in {node for route in routes for node in route[:2]}
    ]
    assert_same_rows(stations.station_travel_times(spark, network_dir), expected)


def test_communities_match_ten_iterations_of_label_propagation(spark, network_dir):
    neighbours = defaultdict(dict)
    for a, b, weight in select(
        network_dir, EDGES_SQL.format("least(a, b)", "greatest(a, b)")
    ):
        neighbours[a][b] = neighbours[b][a] = weight
    labels = {station: station for station in neighbours}
    for _ in range(10):
        votes = {station: Counter() for station in neighbours}
        for station, weights in neighbours.items():
            for neighbour, weight in weights.items():
                votes[station][labels[neighbour]] += weight
        labels = {
            station: min((-n, label) for label, n in counts.items())[1]
            for station, counts in votes.items()
        }
    sizes = Counter(labels.values())
    expected = [(station, label, sizes[label]) for station, label in labels.items()]
    assert_same_rows(stations.station_communities(spark, network_dir), expected)


def test_path_graph_is_one_connected_component(spark, line_dir):
    assert_same_rows(
        stations.station_components(spark, line_dir),
        [(f"s{n}", "s0", 26) for n in range(26)],
    )
