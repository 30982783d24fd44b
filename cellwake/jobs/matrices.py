"""Build and write origin-destination and commute matrices from raw record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwake.operators import anchors, flows, segmentation
from cellwake.settings import (
    DEFAULT_ANCHOR_HOURS,
    DEFAULT_THRESHOLDS,
    AnchorHours,
    Thresholds,
)
from cellwake.sources import readers, writers


def _read_stays(
    spark: SparkSession,
    signals_path: str,
    cells_path: str,
    fmt: str,
    thresholds: Thresholds,
) -> DataFrame:
    signals_df = readers.read_signals(spark, signals_path, fmt)
    cells_df = readers.read_table(spark, "cells", cells_path, fmt)
    return segmentation.detect_stays_from_signals(signals_df, cells_df, thresholds)


def write_od_matrix(
    spark: SparkSession,
    signals_path: str,
    cells_path: str,
    output: str,
    fmt: str = "parquet",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Overwrite ``output`` with trip and traveller counts per zone pair and return the table."""
    stays_df = _read_stays(spark, signals_path, cells_path, fmt, thresholds)
    matrix_df = flows.od_matrix(segmentation.trips(stays_df, thresholds.max_travel_s))
    return writers.write_table(matrix_df, output)


def write_commute_matrix(
    spark: SparkSession,
    signals_path: str,
    cells_path: str,
    output: str,
    fmt: str = "parquet",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    anchor_hours: AnchorHours = DEFAULT_ANCHOR_HOURS,
) -> DataFrame:
    """Overwrite ``output`` with user counts by home zone and work zone and return the table."""
    stays_df = _read_stays(spark, signals_path, cells_path, fmt, thresholds)
    return writers.write_table(
        anchors.commute_matrix(anchors.anchors(stays_df, anchor_hours)), output
    )
