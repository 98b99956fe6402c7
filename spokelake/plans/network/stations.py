"""Station graph analysis: PageRank, connected components, shortest paths and communities. IDs are not normalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
)

from spokelake.functions.aggregates import most_frequent
from spokelake.operators.graph import (
    Graph,
    symmetrize_links,
    connected_groups,
    page_rank,
    propagate_labels,
    shortest_paths,
    with_group_size,
)
from spokelake.operators.quantiles import duration_bucket, many_group_quantiles
from spokelake.operators.rides import ROUTE, timed_rides
from spokelake.session import materialize
from spokelake.sources.tables import read_trips


def _build_edges(trips: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Build edges between stations, weighted by distinct ride count."""
    valid_trips = trips.dropna(subset=["ride_id", *ROUTE])
    return valid_trips.groupBy(src.alias("a"), dst.alias("b")).agg(
        count_distinct("ride_id").alias("weight")
    )


def _build_undirected_edges(trips: DataFrame) -> DataFrame:
    return _build_edges(trips, least(*ROUTE), greatest(*ROUTE))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by how much of the network's bike flow passes through them (weighted PageRank)."""
    start, end = map(col, ROUTE)
    flow_graph = Graph(
        _build_edges(read_trips(spark, data_dir).filter(start != end), start, end)
    )
    ranked = page_rank(flow_graph).join(flow_graph.nodes, "node")
    return ranked.select(
        col("node").alias("station_id"), "score", "out_links", "in_links"
    )


def station_components(
    spark: SparkSession, data_dir: str, min_rides: int = 2
) -> DataFrame:
    """Find connected components over edges with at least ``min_rides`` rides, labelled by their smallest station ID."""
    trips = read_trips(spark, data_dir)
    stations = trips.select(explode(array(*ROUTE)).alias("node")).dropna().distinct()
    edges = _build_undirected_edges(trips).filter(col("weight") >= min_rides)
    return connected_groups(stations, edges, leader=col("node")).toDF(
        "station_id", "component", "component_size"
    )


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest station, weighting each route by its median duration."""
    start, end = map(col, ROUTE)
    rides = timed_rides(read_trips(spark, data_dir), *ROUTE).filter(start != end)
    durations = materialize(
        rides.select(start, end, col("duration_s").cast("double")), "durations"
    )
    edge_durations = durations.toDF("a", "b", "value").withColumn("copies", lit(1))
    route_graph = Graph(
        many_group_quantiles(
            edge_durations, ["a", "b"], {"weight": 0.5}, duration_bucket
        )
    )
    (origin,) = (
        route_graph.links.groupBy("a")
        .agg(F.sum("n").alias("rides"))
        .agg(most_frequent("a", "rides"))
        .first()
    )
    travel_times = shortest_paths(route_graph, origin).select(
        "node", lit(origin).cast("string"), "distance"
    )
    return travel_times.toDF("station_id", "origin_id", "seconds")


def station_communities(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Detect communities of stations, within which most rides stay, using label propagation."""
    labels = propagate_labels(
        Graph(symmetrize_links(_build_undirected_edges(read_trips(spark, data_dir)))),
        steps,
    )
    members = with_group_size(labels, "label")
    return members.select("node", "label", "size").toDF(
        "station_id", "community", "community_size"
    )
