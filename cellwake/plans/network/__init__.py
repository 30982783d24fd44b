"""Query plans for the cell network: its registry, outages and transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.operators import (
    calibration,
    centrality,
    change_points,
    code_plan,
    flows,
    load,
    quality,
    radio,
    regions,
    register,
)
from cellwake.plans.tables import Tables
from cellwake.settings import STUDY_PERIOD, Period
from cellwake.sources import writers
from cellwake.sources.workspace import resolve_output_folder


def cell_registry_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each cell, quarantining changes with no ``effective_ts``."""
    output = resolve_output_folder(spark, output, "register")
    data = Tables(spark, tables)
    changes = data["cell_changes"]
    writers.write_table(changes.where("effective_ts IS NULL"), f"{output}/quarantine")
    return writers.write_table(
        register.build_cell_history(data["cells"], changes), f"{output}/history"
    )


def locate_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Geolocate each record with an as-of join to the cell version valid at its timestamp."""
    data = Tables(spark, tables)
    cell_history = register.build_cell_history(data["cells"], data["cell_changes"])
    return register.locate_as_of(data["signals"], cell_history)


def cell_zone_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flag cells whose registered zone differs from the zone whose boundary contains them."""
    data = Tables(spark, tables)
    return register.audit_zones(data["cells"], data["zones"])


def mast_coverage_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each mast's share of each zone's area by nearest-mast (Voronoi) assignment."""
    data = Tables(spark, tables)
    return register.compute_coverage_shares(data["cells"], data["zones"])


def cell_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outages of normally busy cells, which could be mistaken for people leaving."""
    data = Tables(spark, tables)
    return quality.detect_cell_outages(data["signals"], data["cells"])


def cell_position_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate cell positions from handover neighbours to detect errors in the registry."""
    data = Tables(spark, tables)
    return radio.estimate_positions(data["signals"], data["cells"])


def ping_pong_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Count ping-pong handovers per cell pair to find handover settings that need tuning."""
    return radio.count_ping_pong_pairs(Tables(spark, tables).raw_points())


def cell_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Build the directed graph of cell-to-cell transitions."""
    data = Tables(spark, tables)
    return flows.cell_transitions(data.raw_points(), noise=data.noise())


def cell_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cells by their PageRank in the transition graph."""
    return centrality.pagerank(cell_transitions(spark, tables))


def functional_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster cells into functional regions whose trips are mostly internal."""
    return regions.functional_regions(Tables(spark, tables).trips())


def cell_busy_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Find each cell's busiest 60-minute window per day, for capacity planning."""
    data = Tables(spark, tables)
    return load.find_busy_hours(data["signals"], data["cells"])


def antenna_direction_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flag antennas whose observed azimuth differs from the registry, such as swapped sectors."""
    data = Tables(spark, tables)
    return calibration.audit_antennas(data.points_with_fixes(), data["cell_antennas"])


def cell_code_plan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Assign cells a small set of radio identity codes with no conflicts in the handover graph."""
    cells = Tables(spark, tables)["cells"]
    plan = code_plan.plan_codes(
        code_plan.build_neighbourhoods(cells, cell_transitions(spark, tables))
    )
    return writers.write_table(plan, resolve_output_folder(spark, output, "code-plan"))


def cell_load_change_points(
    spark: SparkSession, tables: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Detect change points where a cell's load shifts to a new level for at least a day."""
    data = Tables(spark, tables)
    hourly_loads = change_points.compute_hourly_loads(
        data["signals"], data["cells"], period
    )
    return change_points.segment_loads(hourly_loads)
