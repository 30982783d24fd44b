"""Great-circle distances and planar point-in-polygon tests for WGS84 coordinates in degrees."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def haversine_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build the SQL for the haversine distance in metres. Each coordinate is a SQL expression."""
    haversine = (
        f"pow(sin(radians(({lat_b}) - ({lat_a})) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians(({lon_b}) - ({lon_a})) / 2), 2)"
    )
    # Floating-point error can push the haversine of antipodal points above 1. ``least`` ignores
    # nulls, so the upper bound must be null whenever a coordinate is null.
    upper_bound = f"if(isnull({lon_a} + {lat_a} + {lon_b} + {lat_b}), NULL, 1D)"
    return f"({2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, {upper_bound}))))"


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    return F.expr(haversine_sql(lon_a, lat_a, lon_b, lat_b))


def distance_matrix_m(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Compute pairwise distances in metres between arrays of (lon, lat) rows, for use on executors."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(points_a).T[:, :, None],
        np.radians(points_b).T,
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    haversine = np.minimum(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


def bearing_rad(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the initial great-circle bearing from a to b, in radians clockwise from north."""
    phi_a = F.radians(lat_a)
    phi_b = F.radians(lat_b)
    delta_lon = F.radians(F.col(lon_b) - F.col(lon_a))
    return F.atan2(
        F.sin(delta_lon) * F.cos(phi_b),
        F.cos(phi_a) * F.sin(phi_b) - F.sin(phi_a) * F.cos(phi_b) * F.cos(delta_lon),
    )


def to_ecef_m(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    """Convert to spherical ECEF metres, so grids avoid antimeridian and polar edge cases."""
    lon, lat = F.radians(lon), F.radians(lat)
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_M,
    )


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between :func:`to_ecef_m` points."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(arc_length_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def polygon_edges(ring: Column | str) -> Column:
    """Return a polygon's edges as an array of (``a``, ``b``) vertex structs, closing edge last."""
    ring = _to_column(ring)
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring, next_vertices, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )


def polygon_covers_point(
    edges: Column | str, lon: Column | str, lat: Column | str
) -> Column:
    """Check whether a point is inside or on a planar polygon, given its :func:`polygon_edges`."""
    lon, lat = _to_column(lon), _to_column(lat)

    def cross_product(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return (b["lon"] - a["lon"]) * (lat - a["lat"]) - (b["lat"] - a["lat"]) * (
            lon - a["lon"]
        )

    def is_within_bounds(edge: Column, axis: str, value: Column) -> Column:
        endpoints = edge["a"][axis], edge["b"][axis]
        return value.between(F.least(*endpoints), F.greatest(*endpoints))

    def is_on_edge(edge: Column) -> Column:
        return (
            is_within_bounds(edge, "lat", lat)
            & is_within_bounds(edge, "lon", lon)
            & (cross_product(edge) == 0)
        )

    def crosses_eastward_ray(edge: Column) -> Column:
        ends_above = edge["b"]["lat"] > lat
        return ((edge["a"]["lat"] > lat) != ends_above) & (
            (cross_product(edge) > 0) == ends_above
        )

    return (F.size(F.filter(edges, crosses_eastward_ray)) % 2 == 1) | F.exists(
        edges, is_on_edge
    )
