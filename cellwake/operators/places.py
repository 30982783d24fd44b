"""Find each user's significant places: clusters of neighbouring cells in which they stay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.operators import segmentation


def _label_components(positions: np.ndarray, max_chord_m: float) -> np.ndarray:
    """Label each position with the lowest index in its connected component at ``max_chord_m``."""
    labels = np.full(len(positions), -1, dtype=np.int32)
    for seed in range(len(positions)):
        frontier = [seed] if labels[seed] < 0 else []
        while frontier:
            squared_distances = ((positions - positions[frontier.pop()]) ** 2).sum(
                axis=1
            )
            neighbours = np.flatnonzero(
                (squared_distances <= max_chord_m**2) & (labels < 0)
            )
            labels[neighbours] = seed
            frontier.extend(neighbours[neighbours != seed])
    return labels


def find_significant_places(stays: DataFrame, link_m: float = 1000.0) -> DataFrame:
    """Cluster each user's stay cells by single linkage and rank the clusters by dwell time.

    Each user's cells are collected into one small array, which avoids shuffling cell pairs.
    """
    max_chord_m = geo.chord_length_m(link_m)

    @F.pandas_udf("array<int>")
    def label_clusters(coordinates: pd.Series) -> pd.Series:
        return coordinates.map(
            lambda flat: _label_components(flat.reshape(-1, 3), max_chord_m)
        )

    position = F.array(*geo.to_ecef_m("lon", "lat")).alias("xyz")
    cell = F.struct("cell_id", "lon", "lat", "n_stays", "micros", position)
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("dwell_s"), "place_id")
    return (
        stays.groupBy("user_id", "cell_id", "lon", "lat")
        .agg(
            F.count("*").alias("n_stays"),
            F.sum(segmentation.dwell_micros()).alias("micros"),
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
        .withColumn("firsts", label_clusters(F.flatten("cells.xyz")))
        .selectExpr(
            "user_id",
            "inline(zip_with(cells, firsts, (cell, i) -> struct(cell, cells[i].cell_id)))"
            " AS (cell, place_id)",
        )
        .groupBy("user_id", "place_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("cell.n_stays").alias("n_stays"),
            (F.sum("cell.micros") / clock.MICROS_PER_SECOND).alias("dwell_s"),
            F.expr("sum(cell.lon * cell.micros) / sum(cell.micros) AS lon"),
            F.expr("sum(cell.lat * cell.micros) / sum(cell.micros) AS lat"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
    )
