"""Backfills write the history once, into a few ranges that can be read in parallel."""

import pyarrow.parquet as pq

from cellwake.plans import live
from cellwake.sources import readers
from cellwake.streaming import feed, replay
from tests.build import CELLS, at, parse_track, write_tables
from tests.compare import assert_same_table


def backfill_in_three_ranges(spark, tmp_path, plans, query):
    session = spark.newSession()
    machine = (1, "machine", None, None, None)
    session.conf.set(readers.TRIGGER_BYTES_SETTING, "16")
    rows = {
        "signals": parse_track("A@0 B@10 C@500"),
        "cells": CELLS,
        "subscribers": [machine],
    }
    result = query(
        session, write_tables(tmp_path / "in", **rows), str(tmp_path / "out")
    )
    assert len(list(tmp_path.glob("out/landing/*/_landed_through_*"))) == 3
    assert not list(tmp_path.glob("out/landing/_staged/*"))
    assert ["Exchange" in plan for plan in plans if "event_type" in plan] == [False]
    return result


def test_position_backfill_writes_history_once(spark, tmp_path, plans):
    result = backfill_in_three_ranges(spark, tmp_path, plans, live.stream_last_position)
    assert_same_table(result.select("ts", "cell_id"), [(at(500), 3)])


def test_alarm_backfill_writes_history_once(spark, tmp_path, plans):
    result = backfill_in_three_ranges(
        spark, tmp_path, plans, live.stream_silent_machines
    )
    assert_same_table(result, [(1, at(10), at(370), at(500))])


def land_three_days(spark, landing_dir, monkeypatch, n_rows):
    """Replay a time-ordered, single-partition history and return its range directories."""
    monkeypatch.setattr(feed, "run_available", lambda job: None)
    signals = spark.range(n_rows, numPartitions=1).selectExpr(
        "xxhash64(id) AS record_id",
        "xxhash64(id, 1) AS user_id",
        f"timestamp_seconds(id * 3 * 86400 DIV {n_rows}) AS received_ts",
    )
    replay.replay_signals(signals, str(landing_dir), lambda session: None, n_waves=1)
    range_dirs = sorted(landing_dir.glob("[0-9]*"))
    assert spark.read.parquet(*map(str, range_dirs)).count() == n_rows
    return range_dirs


def test_backfill_batch_count_does_not_grow_with_feed_volume(
    spark, tmp_path, monkeypatch
):
    bytes_per_core = 1600 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(readers, "TRIGGER_BYTES_PER_CORE", bytes_per_core)
    for n_rows in (300, 3000):
        assert (
            len(land_three_days(spark, tmp_path / str(n_rows), monkeypatch, n_rows))
            == 3
        )


def test_range_written_by_one_task_has_multiple_row_groups(
    spark, tmp_path, monkeypatch
):
    (range_dir,) = land_three_days(spark, tmp_path, monkeypatch, 1_000_000)
    assert (
        sum(
            pq.read_metadata(file).num_row_groups
            for file in range_dir.glob("*.parquet")
        )
        >= 3
    )
