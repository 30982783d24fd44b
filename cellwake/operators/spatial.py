"""Spatial joins, implemented as equi-joins on multi-resolution grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.functions.columns import assign
from cellwake.sources.workspace import materialize

# Grid sizes grow by a factor of four per level, up to a tile that covers the whole globe.
TILE_DEGREES = [2.0**-7 * 4**level for level in range(9)]
CUBE_METRES = [250.0 * 4**level for level in range(9)]

_AXES = ("x", "y", "z")


def _choose_grid_size(sizes: Sequence[float], min_size: Column) -> Column:
    eligible_sizes = (F.when(min_size <= size, size) for size in sizes[:-1])
    return F.coalesce(*eligible_sizes, F.lit(sizes[-1]))


def _explode_grid_range(low: Column, high: Column) -> Column:
    return F.explode(
        F.sequence(F.floor(low / F.col("size")), F.floor(high / F.col("size")))
    )


def join_points_in_polygons(
    points: DataFrame, polygons: DataFrame, polygon_id_col: str, ring_col: str
) -> DataFrame:
    """Return one row per point and polygon that contains or touches its ``lon`` and ``lat``.

    Each polygon is indexed at the grid level that matches its extent, so polygons of any size are
    tested only against nearby points. Null rings and null coordinates never match.
    """
    bbox = {
        "west": F.array_min(f"{ring_col}.lon"),
        "east": F.array_max(f"{ring_col}.lon"),
        "south": F.array_min(f"{ring_col}.lat"),
        "north": F.array_max(f"{ring_col}.lat"),
    }
    half_extent = F.expr("greatest(east - west, north - south) / 2")
    tiled_polygons = (
        polygons.where(F.size(ring_col) >= 3)
        .withColumns(bbox)
        .select(polygon_id_col, *bbox, geo.polygon_edges(ring_col).alias("edges"))
        .withColumn("size", _choose_grid_size(TILE_DEGREES, half_extent))
        .withColumn("x", _explode_grid_range(F.col("west"), F.col("east")))
        .withColumn("y", _explode_grid_range(F.col("south"), F.col("north")))
    )
    tiled_points = points.withColumn(
        "size", F.explode(F.lit(TILE_DEGREES))
    ).withColumns({"x": F.expr("floor(lon / size)"), "y": F.expr("floor(lat / size)")})
    in_bbox = F.expr("lon BETWEEN west AND east AND lat BETWEEN south AND north")
    return (
        tiled_points.join(tiled_polygons, ["size", "x", "y"])
        .where(in_bbox & geo.polygon_covers_point("edges", "lon", "lat"))
        .select(*points.columns, polygon_id_col)
    )


def _with_cartesian_position(df: DataFrame) -> DataFrame:
    """Add ``at``, the position in metres from a corner of the largest cube, which holds the globe."""
    ecef_coords = zip(_AXES, geo.to_ecef_m("lon", "lat"))
    shifted_coords = (
        (coord_m + geo.EARTH_RADIUS_M + 1).alias(axis) for axis, coord_m in ecef_coords
    )
    return df.withColumn("at", F.struct(*shifted_coords))


def _explode_cube_levels(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("size", F.explode(F.lit(CUBE_METRES)))
    return assign(exploded, **{axis: f"floor(at.{axis} / size)" for axis in _AXES})


def _bounding_box_corner(agg_fn: str) -> Column:
    return F.struct(*(F.expr(f"{agg_fn}(at.{axis}) AS {axis}") for axis in _AXES))


def _squared_length(component_template: str) -> Column:
    return F.expr(
        " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
    )


def nearest(
    points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    k: int = 1,
    slack_m: float = 0.0,
) -> DataFrame:
    """Find the ``k`` nearest sites to each point, at any distance; ties go to the lowest id.

    Also returns all sites that are less than ``slack_m`` further away than the nearest one.

    Both inputs must have non-null ``lon`` and ``lat``, and ``points`` must have no duplicate rows.
    Adds ``site_id_col``, ``distance_m`` and ``nearness``, the 1-based rank by distance.

    The first join bounds the search radius using the smallest cube around the point that contains
    ``k`` sites. The second join compares only the sites in the cubes within that radius.
    """
    cube_key = ["size", *_AXES]
    indexed_sites = _explode_cube_levels(
        _with_cartesian_position(sites.select(site_id_col, "lon", "lat"))
    )
    bbox = _bounding_box_corner("min").alias("low"), _bounding_box_corner("max").alias(
        "high"
    )
    occupied_cubes = (
        indexed_sites.groupBy(*cube_key)
        .agg(F.count("*").alias("n_sites"), *bbox)
        .where((F.col("n_sites") >= k) | (F.col("size") == CUBE_METRES[-1]))
    )
    max_squared_distance = _squared_length(
        "greatest(at.{0} - low.{0}, high.{0} - at.{0})"
    )
    query_points = _with_cartesian_position(
        _explode_cube_levels(_with_cartesian_position(points))
        .join(materialize(occupied_cubes), cube_key)
        .groupBy(*points.columns)
        .agg((F.sqrt(F.min(max_squared_distance)) + slack_m + 1).alias("reach_m"))
        .withColumn("size", _choose_grid_size(CUBE_METRES, F.col("reach_m") / 2))
    )
    for axis in _AXES:
        coord = F.col(f"at.{axis}")
        radius = F.col("reach_m")
        query_points = query_points.withColumn(
            axis, _explode_grid_range(coord - radius, coord + radius)
        )
    distance_window = Window.partitionBy(*points.columns).orderBy(
        "distance_m", site_id_col
    )
    candidates = indexed_sites.withColumnsRenamed(
        {"lon": "site_lon", "lat": "site_lat", "at": "site"}
    )
    ranked = (
        query_points.join(materialize(candidates), cube_key)
        .where(_squared_length("at.{0} - site.{0}") <= F.expr("reach_m * reach_m"))
        .withColumn("distance_m", geo.distance_m("lon", "lat", "site_lon", "site_lat"))
        .select(*points.columns, site_id_col, "distance_m")
        .withColumn("nearness", F.row_number().over(distance_window))
    )
    extra_distance_m = F.col("distance_m") - F.first("distance_m").over(distance_window)
    is_near = (F.col("nearness") <= k) | (extra_distance_m < slack_m)
    return ranked.withColumn("is_near", is_near).where("is_near").drop("is_near")
