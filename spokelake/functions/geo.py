"""Distances and grid cells on a spherical earth. A position is a struct of ``lat`` and ``lng`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def haversine_distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres. The haversine formula gives exactly 0 for equal positions."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlng = sin(radians(b["lng"] - a["lng"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["lat"]))
        * cos(radians(b["lat"]))
        * sin_half_dlng
        * sin_half_dlng
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_coordinates(point: Column, cell_size_m: float) -> list[Column]:
    """Convert a position to earth-centred Cartesian x, y and z, in units of ``cell_size_m``.

    Flooring the coordinates gives a cubic grid cell. Unlike a lat/lng grid, the cells have uniform size and
    need no special case for the poles or the antimeridian. A chord is never longer than its arc, so the
    Euclidean distance between two points never exceeds their surface distance.
    """
    lat = radians(point["lat"])
    lng = radians(point["lng"])
    radius = EARTH_RADIUS_M / cell_size_m
    return [
        radius * cos(lat) * cos(lng),
        radius * cos(lat) * sin(lng),
        radius * sin(lat),
    ]
