"""Cell register operators: version history, zone validation and mast coverage areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import geo
from cellwake.functions.columns import assign
from cellwake.operators import cleaning, spatial
from cellwake.sources.workspace import materialize

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def build_cell_history(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cell, with intervals ``[valid_from, valid_to)``.

    ``cells`` provides the initial versions. Changes to the same cell at the same timestamp are
    deduplicated by highest ``change_id``. No-op changes and changes without a timestamp are ignored.
    """
    attributes = F.struct("lon", "lat", "zone_id")
    initial = cells.select(
        "cell_id",
        F.lit(None).cast("timestamp").alias("valid_from"),
        attributes.alias("state"),
    )
    # A null state means that the cell is out of service.
    updates = (
        changes.where("effective_ts IS NOT NULL")
        .groupBy("cell_id", F.col("effective_ts").alias("valid_from"))
        .agg(
            F.max_by(F.when(~F.col("retired"), attributes), "change_id").alias("state")
        )
    )
    version_window = Window.partitionBy("cell_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        initial.union(updates)
        .withColumn(
            "is_new", ~F.col("state").eqNullSafe(F.lag("state").over(version_window))
        )
        .where("is_new")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .where("state IS NOT NULL")
        .withColumn("version_no", F.row_number().over(version_window))
        .select("cell_id", "version_no", "state.*", "valid_from", "valid_to")
    )


def locate_as_of(signals: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate valid records, as-of join them to their cell's version and add a ``status``."""
    versions = materialize(versions)
    record_cols = ["record_id", "user_id", "ts", "cell_id"]
    known_cells = versions.where("version_no = 1").selectExpr(
        "cell_id", "true AS is_known"
    )
    join_condition = F.expr(
        "cell_id = versioned_cell AND (valid_from IS NULL OR valid_from <= ts)"
        " AND (valid_to IS NULL OR ts < valid_to)"
    )
    status = (
        F.when(F.isnull("is_known"), "unknown")
        .when(F.isnull("version_no"), "out_of_service")
        .when(F.isnull("lon") | F.isnull("lat") | F.isnull("zone_id"), "incomplete")
        .otherwise("located")
    )
    return (
        cleaning.drop_invalid(signals)
        .select(*record_cols)
        .distinct()
        .join(known_cells, "cell_id", "left")
        .join(
            versions.withColumnRenamed("cell_id", "versioned_cell"),
            join_condition,
            "left",
        )
        .select(
            *record_cols, "version_no", "lon", "lat", "zone_id", status.alias("status")
        )
    )


def audit_zones(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each cell's registered zone with the zone containing it (lowest ID if several)."""
    containing_zones = (
        spatial.join_points_in_polygons(
            cells.select("cell_id", "lon", "lat"), zones, "zone_id", "boundary"
        )
        .groupBy("cell_id")
        .agg(F.min("zone_id").alias("found_zone"))
    )
    status = (
        F.when(F.isnull("lon") | F.isnull("lat"), "no_position")
        .when(F.isnull("found_zone"), "outside")
        .when(F.isnull("listed_zone"), "unlisted")
        .when(F.col("listed_zone") != F.col("found_zone"), "mismatch")
        .otherwise("ok")
    )
    return (
        cells.withColumnRenamed("zone_id", "listed_zone")
        .join(containing_zones, "cell_id", "left")
        .select("cell_id", "listed_zone", "found_zone", status.alias("status"))
    )


def masts(cells: DataFrame) -> DataFrame:
    """Return the distinct cell positions, using the lowest cell ID at each as ``mast_id``."""
    located_cells = cells.dropna(subset=["lon", "lat"])
    return located_cells.groupBy("lon", "lat").agg(F.min("cell_id").alias("mast_id"))


def with_positions(df: DataFrame, cells: DataFrame, *prefixes: str) -> DataFrame:
    """Add ``<prefix>_lon`` and ``<prefix>_lat`` for each prefix by joining on ``<prefix>_cell``."""
    for prefix in prefixes:
        col_names = f"{prefix}_cell", f"{prefix}_lon", f"{prefix}_lat"
        df = df.join(
            cells.select("cell_id", "lon", "lat").toDF(*col_names), col_names[0]
        )
    return df


def compute_service_centres(
    cells: DataFrame, antennas: DataFrame, range_share: float = 0.4
) -> DataFrame:
    """Offset each sector cell from its mast along its azimuth by ``range_share`` of its range."""
    is_sector = F.expr("beam_deg BETWEEN 1 AND 359 AND range_m > 0")
    offset_deg = F.when(
        is_sector, F.col("range_m") * range_share / geo.METRES_PER_DEGREE
    )
    azimuth = F.radians("azimuth_deg")
    direction = {"lon": F.sin(azimuth) / F.cos(F.radians("lat")), "lat": F.cos(azimuth)}
    shifted = {
        axis: F.coalesce(F.col(axis) + offset_deg * factor, axis)
        for axis, factor in direction.items()
    }
    return (
        cells.join(antennas, "cell_id", "left")
        .withColumns(shifted)
        .select(*cells.columns)
    )


def _split_into_trapezoids(zones: DataFrame) -> DataFrame:
    """Decompose each zone exactly into trapezoids by splitting at the latitude of every vertex.

    ``west`` and ``east`` hold the longitude of a side at the ``bottom`` and at the ``top``.
    """
    mid_lat = (F.col("south") + F.col("north")) / 2

    def spans_band(edge: Column) -> Column:
        a, b = edge["a"]["lat"], edge["b"]["lat"]
        return (F.least(a, b) <= F.col("south")) & (F.greatest(a, b) >= F.col("north"))

    def interpolate_side(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        slope = (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
        latitudes = {"middle": mid_lat, "bottom": F.col("south"), "top": F.col("north")}
        return F.struct(
            *(
                (a["lon"] + (y - a["lat"]) * slope).alias(n)
                for n, y in latitudes.items()
            )
        )

    return (
        zones.where(F.size("boundary") >= 3)
        .repartition(zones.sparkSession.sparkContext.defaultParallelism, "zone_id")
        .withColumn("edges", geo.polygon_edges("boundary"))
        .withColumn("parallels", F.sort_array(F.array_distinct("boundary.lat")))
        .select(
            "zone_id",
            "edges",
            "parallels",
            F.posexplode("parallels").alias("band", "south"),
        )
        .withColumn("north", F.expr("get(parallels, band + 1)"))
        .withColumn(
            "sides",
            F.sort_array(F.transform(F.filter("edges", spans_band), interpolate_side)),
        )
        .select(
            "zone_id",
            "south",
            "north",
            "sides",
            F.posexplode("sides").alias("i", "west"),
        )
        .where("i % 2 = 0")
        .selectExpr(
            "zone_id", "south", "north", "i", "west", "get(sides, i + 1) AS east"
        )
    )


def _sample_zone_points(zones: DataFrame, n_probes: int) -> DataFrame:
    """Sample ``n_probes`` points per zone, each representing an equal area regardless of shape.

    Points are spaced evenly over the cumulative area of the trapezoids and offset horizontally by a
    golden-ratio sequence, which gives far more uniform coverage than a square grid of the same size.
    """
    zone_partition = "PARTITION BY zone_id"
    widths = {
        base: f"greatest(east.{base} - west.{base}, 0)" for base in ("bottom", "top")
    }
    trapezoids = assign(
        assign(_split_into_trapezoids(zones), **widths),
        area="(bottom + top) * (north - south)",
    )
    sample_density = f"{n_probes} / sum(area) OVER ({zone_partition})"
    sample_ranges = assign(
        trapezoids.where("area > 0"),
        until=f"sum(area) OVER ({zone_partition} ORDER BY south, i) * {sample_density}",
    )
    sample_ranges = assign(
        sample_ranges,
        since=f"lag(until, 1, 0D) OVER ({zone_partition} ORDER BY south, i)",
    )
    samples = assign(
        sample_ranges.where("floor(since + 0.5) < floor(until + 0.5)"),
        probe="explode(sequence(floor(since + 0.5), floor(until + 0.5) - 1))",
    )
    samples = assign(samples, below="(probe + 0.5D - since) / (until - since)")
    # Convert the area fraction ``below`` to the matching fraction of the trapezoid's height.
    width = "sqrt((1 - below) * bottom * bottom + below * top * top)"
    height_fraction = f"below * (bottom + top) / (bottom + {width})"
    lon_offset = f"(probe * {_GOLDEN_RATIO}D % 1) * (bottom + rise * (top - bottom))"
    return assign(samples, rise=height_fraction).selectExpr(
        "zone_id",
        "probe",
        f"west.bottom + rise * (west.top - west.bottom) + {lon_offset} AS lon",
        "south + rise * (north - south) AS lat",
    )


def compute_coverage_shares(
    cells: DataFrame, zones: DataFrame, n_probes: int = 10946
) -> DataFrame:
    """Estimate the share of each zone's area that is nearest to each mast by numerical integration.

    The default resolution is accurate to about 0.002.
    """
    samples = _sample_zone_points(zones, n_probes)
    return (
        spatial.nearest(samples, materialize(masts(cells)), "mast_id")
        .groupBy("zone_id", "mast_id")
        .agg(F.count("*").alias("area"))
        .withColumn(
            "share", F.col("area") / F.sum("area").over(Window.partitionBy("zone_id"))
        )
        .drop("area")
    )
