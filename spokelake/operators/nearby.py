"""Spatial distance joins. A 3D grid index limits comparisons to points in neighbouring cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from spokelake.functions.geo import grid_coordinates, haversine_distance_m
from spokelake.session import materialize, materialize_with_metrics

_AXES = ("x", "y", "z")
# Guards against floating-point error for points that lie exactly on the radius.
_MARGIN = 1.000001
_DIAGONAL = math.sqrt(len(_AXES)) * _MARGIN
# Stop subdividing below this cell size: the remaining candidate sites are effectively equidistant.
_SMALLEST_EDGE_M = 0.001


def _grid_cell(cell_size_m: float) -> Column:
    coordinates = grid_coordinates(col("position"), cell_size_m)
    return struct(
        *(floor(value).alias(axis) for axis, value in zip(_AXES, coordinates))
    )


def _explode_to_nearby_cells(
    df: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Replicate each row for every ``cell`` within ``radius_m`` of its ``position``."""
    radius_cells = radius_m * _MARGIN / cell_size_m
    exploded = df.withColumns(
        dict(zip(_AXES, grid_coordinates(col("position"), cell_size_m)))
    )
    axis_distances = []
    for axis in _AXES:
        coord = col(axis)
        cell_index = col(f"cell_{axis}")
        exploded = exploded.withColumn(
            f"cell_{axis}",
            explode(sequence(floor(coord - radius_cells), floor(coord + radius_cells))),
        )
        axis_distances.append(
            greatest(cell_index - coord, coord - cell_index - 1, lit(0.0))
        )
    cell = struct(*(col(f"cell_{axis}").alias(axis) for axis in _AXES))
    return exploded.filter(
        sum(d * d for d in axis_distances) <= radius_cells * radius_cells
    ).select(*df.columns, cell.alias("cell"))


def _distance_to_site_m() -> Column:
    return haversine_distance_m(col("position"), col("site"))


def nearest_within(
    points: DataFrame, sites: DataFrame, site_id: str, radius_m: float, crowd: int = 256
) -> DataFrame:
    """Replace each point's ``position`` with the nearest site within the radius and its ``distance_m``, or nulls.

    The other columns of ``points`` must form a unique key. Ties go to the smallest site id. A point is compared
    only with sites within the radius of its cell, and sites are deduplicated by position.
    """
    keys = points.drop("position").columns
    distinct_sites = sites.groupBy("position").agg(F.min(site_id).alias(site_id))
    candidates = _explode_to_nearby_cells(
        distinct_sites, radius_m, radius_m
    ).withColumnRenamed("position", "site")
    return (
        _with_candidates(points, candidates, radius_m, crowd)
        .withColumn("distance_m", _distance_to_site_m())
        .groupBy(*keys)
        .agg(
            F.min(
                when(col("distance_m") <= radius_m, struct("distance_m", site_id))
            ).alias("nearest")
        )
        .select(*keys, f"nearest.{site_id}", "nearest.distance_m")
    )


def _with_candidates(
    points: DataFrame, candidates: DataFrame, cell_size_m: float, crowd: int
) -> DataFrame:
    """Join each point to the candidate sites of its cell, which include its nearest site.

    Cells with more than ``crowd`` candidates are recursively split into subcells of half the width. A subcell
    keeps only the sites that could be nearest to one of its points: measured from any of its points, these are
    at most two subcell diagonals farther away than the nearest site.
    """
    points = points.withColumn("cell", _grid_cell(cell_size_m))
    candidates = materialize(candidates, "candidates")
    cell_counts = candidates.groupBy("cell").count()
    dense_cells, metrics = materialize_with_metrics(
        cell_counts.filter(col("count") > crowd), "crowded-cells", cells=count("*")
    )
    if not metrics["cells"] or cell_size_m < _SMALLEST_EDGE_M:
        return points.join(candidates, "cell", "left")
    subcell_size_m = cell_size_m / 2
    dense_points = materialize(points.join(dense_cells, "cell", "semi"), "points")
    subcells = dense_points.groupBy(
        "cell", _grid_cell(subcell_size_m).alias("part")
    ).agg(F.min("position").alias("position"))
    distances = candidates.join(materialize(subcells, "parts"), "cell").withColumn(
        "metres", _distance_to_site_m()
    )
    min_distances = materialize(
        distances.groupBy("part").agg(F.min("metres").alias("least")), "least-distances"
    )
    pruned = distances.join(min_distances, "part").filter(
        col("metres") <= col("least") + 2 * _DIAGONAL * subcell_size_m
    )
    subcell_candidates = pruned.withColumn("cell", col("part")).select(
        candidates.columns
    )
    sparse_pairs = points.join(dense_cells, "cell", "anti").join(
        candidates, "cell", "left"
    )
    return sparse_pairs.unionByName(
        _with_candidates(dense_points, subcell_candidates, subcell_size_m, crowd)
    )


def links_within(nodes: DataFrame, group_col: str, radius_m: float) -> DataFrame:
    """Build links that connect, directly or transitively, nodes with equal ``group_col`` at most ``radius_m`` apart.

    Not every such pair is emitted, since a dense cluster would have quadratically many. Cells are small enough
    that all nodes in a cell are within the radius of each other, so each node is linked to a representative of its
    own cell and of every other cell with a node in range. This is the grid-based DBSCAN of Gan and Tao (2015).
    """
    cell_size_m = radius_m / _DIAGONAL
    shared_keys = materialize(
        nodes.groupBy(group_col).count().filter(col("count") > 1), "shared-values"
    )
    candidate_nodes = materialize(
        nodes.join(shared_keys, group_col, "semi").select(
            "node", group_col, "position"
        ),
        "namesakes",
    )
    indexed_nodes = candidate_nodes.withColumn("cell", _grid_cell(cell_size_m))
    representatives = indexed_nodes.groupBy(group_col, "cell").agg(
        F.min("node").alias("b")
    )
    positions = (
        indexed_nodes.select(group_col, "cell", "position")
        .distinct()
        .toDF("spot_group", "spot_cell", "spot")
    )
    has_neighbour = [
        col(group_col) == col("spot_group"),
        col("cell") == col("spot_cell"),
        haversine_distance_m(col("position"), col("spot")) <= radius_m,
    ]
    neighbour_cells = _explode_to_nearby_cells(
        candidate_nodes, cell_size_m, radius_m
    ).join(positions, has_neighbour, "semi")
    return neighbour_cells.join(representatives, [group_col, "cell"]).select(
        col("node").alias("a"), "b"
    )
