"""Test operator code paths that run only on large or skewed data."""

import itertools
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokelake.jobs import JOBS
from spokelake.operators import frames, graph
from spokelake.operators.frames import create_local_df, prune_for_join
from spokelake.operators.nearby import links_within, nearest_within
from spokelake.operators.quantiles import duration_bucket, many_group_quantiles
from spokelake.specification import get_job_sql
from tests.support.compare import assert_matches_sql, assert_same_rows

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def make_nodes_at_equator(spark, offsets_m):
    """Create same-named nodes at (north, east) offsets in metres from (0, 0), where a planar approximation holds."""
    rows = (
        (node, "same", (y / METRES_PER_DEGREE, x / METRES_PER_DEGREE))
        for node, (y, x) in offsets_m.items()
    )
    return create_local_df(
        spark,
        "node string, name string, position struct<lat: double, lng: double>",
        rows,
    )


def test_quantiles_of_large_and_small_groups_are_exact(spark):
    rng = Random(3)
    sizes = {"large": 900, None: 400, "small": 50, "pair": 2, "single": 1}
    rows = [
        (key, rng.randint(1, 3000) / 4, rng.randint(1, 3))
        for key, n in sizes.items()
        for _ in range(n)
    ]
    quantiles = {"min": 0.0, "median": 0.5, "p99": 0.99, "max": 1.0}
    groups = {
        key: [
            value
            for group, value, copies in rows
            if group == key
            for _ in range(copies)
        ]
        for key in sizes
    }
    expected = [
        (key, len(vals), *np.quantile(vals, list(quantiles.values())).tolist())
        for key, vals in groups.items()
    ]
    df = create_local_df(spark, "key string, value double, copies bigint", rows)
    assert_same_rows(
        many_group_quantiles(
            df, ["key"], quantiles, duration_bucket, sortable_rows=100
        ),
        expected,
    )


def test_graph_state_over_broadcast_limit_falls_back_to_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 5.0), ("d", "a", 1.0)]
    network = graph.Graph(
        create_local_df(spark, "a string, b string, weight double", edges)
    )
    assert_same_rows(
        graph.shortest_paths(network, "a"),
        [("a", 0.0), ("b", 1.0), ("c", 2.0), ("d", None)],
    )


@pytest.mark.parametrize("name", ["duplicate_ride_ids", "silver_trips_quarantine"])
def test_duplicate_ids_over_broadcast_limit_fall_back_to_shuffle(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, get_job_sql(JOBS[name]))


def test_finds_nearest_site_in_and_around_dense_cluster(spark):
    rng = Random(5)

    def sample_points(count, stddev_m):
        return [(rng.gauss(0, stddev_m), rng.gauss(0, stddev_m)) for _ in range(count)]

    sites = {
        f"{i:03}": pos
        for i, pos in enumerate(sample_points(300, 80) + sample_points(20, 900))
    }
    points = {
        str(i): pos
        for i, pos in enumerate(sample_points(200, 80) + sample_points(200, 600))
    }
    nearest = {
        point: min((math.dist(pos, sites[site]), site) for site in sites)
        for point, pos in points.items()
    }
    expected = [
        (point, site, dist) if dist <= 250 else (point, None, None)
        for point, (dist, site) in nearest.items()
    ]
    sites_df = make_nodes_at_equator(spark, sites).withColumnRenamed("node", "site_id")
    result = nearest_within(
        make_nodes_at_equator(spark, points).drop("name"),
        sites_df,
        "site_id",
        250,
        crowd=100,
    )
    assert_same_rows(result, expected, tolerance=1e-6)


def test_dense_cluster_avoids_all_pairs_edges(spark):
    cluster = {str(i): (i / 100, 0) for i in range(1000)}
    assert links_within(
        make_nodes_at_equator(spark, cluster), "name", 50
    ).count() < 10 * len(cluster)


def test_proximity_components_match_brute_force(spark):
    rng = Random(4)
    offsets_m = {
        f"{i:03}": (rng.uniform(0, 700), rng.uniform(0, 700)) for i in range(200)
    }
    groups = {node: {node} for node in offsets_m}
    for a, b in itertools.combinations(offsets_m, 2):
        if math.dist(offsets_m[a], offsets_m[b]) <= 50:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    nodes = make_nodes_at_equator(spark, offsets_m)
    result = graph.connected_groups(
        nodes, links_within(nodes, "name", 50), leader=col("node")
    )
    assert_same_rows(
        result, [(node, min(group), len(group)) for node, group in groups.items()]
    )


@pytest.mark.parametrize("partners", [0, 3, 1500])
def test_join_pruning_preserves_matching_rows(spark, partners):
    left_df = spark.range(2000)
    right_df = spark.range(partners)
    assert (
        prune_for_join(left_df, right_df, "id").join(right_df, "id").count() == partners
    )
