"""Journey features are computed with one shuffle of the points and a bounded task size."""

import re

from cellwake.models import travel_mode
from cellwake.operators import shuffles
from cellwake.plans import learning
from cellwake.plans.tables import Tables
from cellwake.sources.workspace import materialize
from tests.build import CELLS, at, table, parse_track, write_tables
from tests.compare import assert_same_table

DIARY_ENTRY = (5, 1, at(30), at(40), "car", None, None)


def test_points_are_matched_to_journeys_without_join(spark, folder, plans):
    points = Tables(spark, folder).stored_points("event_type")
    features = materialize(
        travel_mode._compute_movement_features(
            table(spark, "travel_diaries", [DIARY_ENTRY]), points
        )
    )
    assert_same_table(
        features.selectExpr("entry_id", "n_points", "round(displacement_m)"),
        [(5, 3, 2144.0)],
    )
    assert "Join" not in plans[-1] and "SortAggregate" not in plans[-1]


def test_partition_count_scales_with_volunteer_point_count(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 1)
    rows = {
        "signals": parse_track("A@0 A@30 C@40 C@70"),
        "cells": CELLS,
        "travel_diaries": [DIARY_ENTRY],
    }
    learning.travel_mode_model(spark, write_tables(tmp_path / "in", **rows))
    partition_counts = re.findall(r"hashpartitioning\(user_id, (\d+)\)", "".join(plans))
    assert max(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
