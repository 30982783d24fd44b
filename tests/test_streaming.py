"""Tests for streaming jobs: output timing and consistency across restarts and micro-batches."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellwake.jobs import ingest
from cellwake.plans import catalog
from cellwake.sources import readers, workspace, writers
from cellwake.sources.store import PartitionedStore
from cellwake.streaming import (
    feed,
    file_ingest,
    positions,
    presence,
    replay,
    silence,
    trajectories,
)
from tests.build import (
    CELLS,
    make_arrow_table,
    at,
    ring,
    table,
    parse_track,
    write_tables,
)
from tests.compare import (
    assert_same_table,
    list_data_files,
    plain,
    find_rewritten_partitions,
)


class FeedFolders:
    """Landing and output directories for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.landing = str(self.folder)
        self.output = str(base_dir / "output")
        self.folder.mkdir()

    def land(self, rows):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table("signals", rows), self.folder / name)

    def close(self, job):
        feed.close_feed(self.spark, self.landing)
        feed.run_available(job)


@pytest.fixture
def live(spark, tmp_path):
    return FeedFolders(spark, tmp_path)


def run_until_stopped(job):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        feed.run_available(job)


def test_presence_slot_is_emitted_after_allowed_lateness(spark, cells, live):
    job = presence.presence_job(spark, live.landing, cells, live.output)
    live.land(parse_track("A@10 B@20 A@179", 1) + parse_track("A@600-500", 2))
    feed.run_available(job)
    assert presence.read_presence(spark, live.output).isEmpty()

    live.land(
        parse_track("A@59+120", 3)
        + parse_track("A@59+121", 4)
        + parse_track("C@180", 1, 10)
    )
    feed.run_available(job)
    assert_same_table(presence.read_presence(spark, live.output), [(at(0), 101, 2)])

    live.land(parse_track("A@60+120", 5))
    live.close(job)
    expected = [(at(0), 101, 2), (at(60), 101, 1), (at(120), 101, 1), (at(180), 102, 1)]
    assert_same_table(presence.read_presence(spark, live.output), expected)


def test_stays_wait_for_late_records_and_are_emitted_once(spark, cells, live, stop_at):
    job = trajectories.stays_job(spark, live.landing, cells, live.output)

    def read_emitted_stays():
        stays_df = trajectories.read_stays(spark, live.output)
        return stays_df.select("user_id", "start_ts", "end_ts", "n_records")

    live.land(
        parse_track("A@0 A@20", 1)
        + parse_track("A@0 A@20", 2)
        + parse_track("A@0 A@50 A@100", 3)
    )
    feed.run_available(job)
    live.land(parse_track("B@10+120", 1, 10) + parse_track("A@150 A@200 A@250", 3, 10))
    stop_at(feed.DoubleBufferedState, "save")
    run_until_stopped(job)
    feed.run_available(job)
    assert_same_table(read_emitted_stays(), [(2, at(0), at(20), 2)])
    state_df = feed.DoubleBufferedState(
        spark, f"{live.output}/open_visits", "user_id BIGINT"
    ).before(99)
    assert_same_table(state_df, [(3,)])

    live.close(job)
    assert_same_table(
        read_emitted_stays(), [(2, at(0), at(20), 2), (3, at(0), at(250), 6)]
    )


def test_crossings_span_batches_and_are_not_duplicated_on_restart(
    spark, cells, live, stop_at
):
    job = trajectories.crossings_job(spark, live.landing, cells, live.output)
    live.land(parse_track("A@0 C@5+100 A@10", 1) + parse_track("A@10 C@135", 2))
    feed.run_available(job)
    first_slot = [(at(0), 101, 102, 1), (at(0), 102, 101, 1)]
    assert_same_table(trajectories.read_crossings(spark, live.output), first_slot)

    live.land(parse_track("C@70+100 B@70+100", 1, 10) + parse_track("A@300", 3))
    stop_at(feed.DoubleBufferedState, "save")
    run_until_stopped(job)
    live.close(job)
    expected = [*first_slot, (at(60), 101, 102, 1)]
    assert_same_table(trajectories.read_crossings(spark, live.output), expected)


def test_surge_alerts_are_emitted_mid_stream_exactly_once(spark, cells, live, stop_at):
    cell_a_polygon = ring((9.999, 49.999), (10.001, 49.999), (10.0, 50.001))
    venues = table(spark, "venues", [(7, None, None, cell_a_polygon)])
    job = presence.surge_job(spark, live.landing, cells, venues, live.output)
    surge_rows = [row for user_id in range(5) for row in parse_track("A@100", user_id)]
    live.land(
        surge_rows
        + parse_track("A@5", 5)
        + parse_track("A@5", 6)
        + parse_track("A@5", 7)
        + parse_track("C@600", 8)
    )
    stop_at(feed, "append_once", lambda df, path, batch_no: path.endswith("crowds"))
    run_until_stopped(job)
    alerts = [(7, at(minute), 5, 0, True) for minute in (75, 90)]
    assert_same_table(presence.read_crowds(spark, live.output, "alerts"), alerts)

    live.close(job)
    assert_same_table(presence.read_crowds(spark, live.output, "alerts"), alerts)
    non_alerts = [(7, at(minute), 5, 3, False) for minute in (45, 60)]
    assert_same_table(
        presence.read_crowds(spark, live.output).where("n_users = 5"),
        alerts + non_alerts,
    )


def test_older_record_does_not_overwrite_newer_position(
    spark, cells, live, stop_at, monkeypatch
):
    monkeypatch.setattr(positions, "BATCHES_PER_COMPACTION", 1)
    job = positions.positions_job(spark, live.landing, cells, live.output)
    live.land(
        parse_track("A@100", 1) + parse_track("A@100", 2, 10) + parse_track("A@100", 3)
    )
    feed.run_available(job)
    live.land(
        parse_track("B@50+9000 C@9999-500", 1, 10)
        + parse_track("B@100+9000", 2)
        + parse_track("C@101", 3, 10)
    )
    stop_at(PartitionedStore, "_publish")
    run_until_stopped(job)
    feed.run_available(job)
    positions_df = positions.read_positions(spark, live.output).select(
        "user_id", "cell_id"
    )
    assert_same_table(positions_df, [(1, 1), (2, 2), (3, 3)])


def test_small_batch_does_not_rewrite_compacted_positions(
    spark, cells, live, monkeypatch
):
    monkeypatch.setattr(positions, "BATCHES_PER_COMPACTION", 2)
    job = positions.positions_job(spark, live.landing, cells, live.output)
    files_before = {}
    for rows in (
        parse_track("A@1", 1) + parse_track("A@1", 2),
        parse_track("B@2", 3),
        parse_track("C@3", 2, 10),
    ):
        files_before = list_data_files(Path(live.output, "positions"))
        live.land(rows)
        feed.run_available(job)
    assert files_before and not find_rewritten_partitions(
        files_before, Path(live.output, "positions")
    )
    positions_df = positions.read_positions(spark, live.output).select(
        "user_id", "cell_id"
    )
    assert_same_table(positions_df, [(1, 1), (2, 3), (3, 2)])


def test_alarms_are_raised_and_cleared_mid_stream_and_survive_restart(
    spark, live, stop_at
):
    device_classes = {
        1: "machine",
        2: " Machine ",
        3: "machine",
        4: "handset",
        5: "machine",
        6: "machine",
    }
    subscribers = table(
        spark,
        "subscribers",
        [(*row, None, None, None) for row in device_classes.items()],
    )
    job = silence.alarm_job(spark, live.landing, subscribers, live.output)
    live.land(
        parse_track("A@0", 1)
        + parse_track("A@0", 2)
        + parse_track("A@0", 4)
        + parse_track("Z@480", 9)
    )
    feed.run_available(job)
    assert silence.read_alarms(spark, live.output).isEmpty()

    live.land(
        parse_track("A@360+120", 2, 10)
        + parse_track("A@300+181 A@900-1", 1, 10)
        + parse_track("A@482", 3)
    )
    stop_at(feed, "append_once")
    run_until_stopped(job)
    feed.run_available(job)
    assert_same_table(
        silence.read_alarms(spark, live.output), [(1, at(0), at(360), None)]
    )

    live.land(parse_track("A@600 A@500+110", 1, 20))
    feed.run_available(job)
    cleared_alarm = (1, at(0), at(360), at(500))
    assert_same_table(silence.read_alarms(spark, live.output), [cleared_alarm])

    live.land(parse_track("A@842", 5))
    live.close(job)
    assert_same_table(
        silence.read_alarms(spark, live.output),
        [cleared_alarm, (2, at(360), at(720), None)],
    )
    assert spark.read.parquet(f"{live.output}/alarms").count() == 3


def test_high_volume_device_is_preaggregated_into_few_spans(spark):
    signals = spark.range(200_000).selectExpr(
        "7L AS user_id", "timestamp_millis(id) AS ts"
    )
    subscribers = table(spark, "subscribers", [(7, "machine", None, None, None)])
    spans = silence._build_activity_spans(
        signals, subscribers, silence.SILENCE_THRESHOLD_S
    ).collect()
    assert len(spans) < 500
    assert silence._merge_spans([list(span[2:]) for span in spans], 1000) == [
        [0, 199_999_000]
    ]


class NoMtimeFileSystem:
    """File system wrapper that simulates an object store, where modification times cannot be set."""

    def __init__(self, file_system):
        self._file_system = file_system

    def __getattr__(self, name):
        assert name != "setTimes"
        return getattr(self._file_system, name)


def test_backfill_keeps_state_bounded_and_does_not_depend_on_mtimes(
    spark, live, monkeypatch, stop_at
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(readers.TRIGGER_BYTES_SETTING, "200000")
    signals = session.range(144_000).selectExpr(
        "id AS record_id",
        "id % 500 AS user_id",
        "timestamp_seconds(id DIV 500 * 1800) AS ts",
        "1L AS cell_id",
        "'data' AS event_type",
        "timestamp_seconds(id DIV 500 * 1800 + pmod(hash(id), 7201)) AS received_ts",
    )
    batches = []

    def get_no_mtime_file_system(spark, path, get_file_system=workspace._file_system):
        file_system, hadoop_path = get_file_system(spark, path)
        return NoMtimeFileSystem(file_system), hadoop_path

    def make_job(replay_session):
        return presence.presence_job(
            replay_session,
            live.landing,
            table(replay_session, "cells", CELLS),
            live.output,
        )

    def run_and_record_progress(job):
        for file in live.folder.rglob("*.parquet"):
            os.utime(file, (0, file.stat().st_mtime - random.uniform(0, 3600)))
        query = job.trigger(availableNow=True).start()
        query.awaitTermination()
        batches.extend(query.recentProgress)

    monkeypatch.setattr(feed, "run_available", run_and_record_progress)
    monkeypatch.setattr(workspace, "_file_system", get_no_mtime_file_system)
    stop_at(workspace, "touch", lambda spark, path: "/3/_landed" in path)
    with pytest.raises(InterruptedError):
        replay.replay_signals(signals, live.landing, make_job, n_waves=1)
    replay.replay_signals(signals, live.landing, make_job, n_waves=1)
    expected = [
        (datetime(1970, 1, 1) + timedelta(hours=hour), 101, 500) for hour in range(144)
    ]
    assert_same_table(presence.read_presence(session, live.output), expected)
    state_operators = [state for batch in batches for state in batch.stateOperators]
    assert len(batches) >= 8
    # Eviction lags by one micro-batch, so the state holds one batch plus the allowed lateness.
    hours_per_batch = max(batch.numInputRows for batch in batches) / 1000
    assert (
        max(state.numRowsTotal for state in state_operators)
        <= 500 * (hours_per_batch + 3)
        < 500 * 20
    )
    assert all("rocksdbSstFileSize" in state.customMetrics for state in state_operators)


def test_files_are_ingested_exactly_once_across_restart(spark, live, stop_at):
    # All export lines are synthetic test data, including the malformed one.
    job = file_ingest.ingest_job(spark, live.landing, live.output)
    (live.folder / "a.csv").write_text("1,,,,\n1,,,,\njunk\n")
    feed.run_available(job)
    (live.folder / "b.json").write_text(
        '{"record_id": 2, "ts": "2025-03-03T00:00:00Z"}\n'
    )
    stop_at(
        writers,
        "write_partitions",
        lambda df, path, *partition_cols, **_: path.endswith("ledger"),
    )
    run_until_stopped(job)
    feed.run_available(job)
    assert_same_table(
        ingest.read_records(spark, live.output).select("record_id"), [(1,), (1,), (2,)]
    )
    ledger = ingest.read_ledger(spark, live.output).select(
        "file_name", "n_rejected", "last_ts"
    )
    assert_same_table(ledger, [("a.csv", 1, None), ("b.json", 0, at(0))])


@pytest.mark.parametrize("name", ["stream_file_ingest", "live_presence_job"])
def test_backfill_is_idempotent(spark, tmp_path, name):
    # The export lines are synthetic test data; one field contains an embedded newline.
    lines = [(1, "a", "csv", '1,,,,"two\nlines"'), (2, "b", "csv", "2,,,,")]
    input_dir = write_tables(
        tmp_path / "in", signals=parse_track("A@0"), cells=CELLS, signal_lines=lines
    )
    query = catalog.discover_queries()[name]
    first_run, second_run = (
        plain(query(spark, input_dir, str(tmp_path / "out"))) for _ in range(2)
    )
    assert_same_table(second_run, first_run)
    expected = {
        "stream_file_ingest": [(file_name, 1, 0, None, None) for file_name in "ab"],
        "live_presence_job": [(at(0), 101, 1)],
    }
    assert_same_table(first_run, expected[name])


def test_small_backfill_reduces_shuffle_partitions_and_inherits_other_settings(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "5000")
    caller_session.conf.set("spark.sql.streaming.minBatchesToRetain", "7")
    replay_session = replay.create_replay_session(caller_session, n_rows=10)
    assert int(replay_session.conf.get("spark.sql.shuffle.partitions")) < 5000
    assert replay_session.conf.get("spark.sql.streaming.minBatchesToRetain") == "7"
    assert caller_session.conf.get("spark.sql.shuffle.partitions") == "5000"
