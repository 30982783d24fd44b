"""The feed store's initial load takes one shuffle and one sort; corrections take one scan."""

import pytest
from pyspark.sql import functions as F

from cellwake.jobs import corrections
from cellwake.plans.tables import Tables
from cellwake.sources import workspace
from tests.build import table, parse_track
from tests.compare import assert_same_table


def test_initial_load_uses_one_shuffle(spark, folder, plans, tmp_path):
    corrections.start_store(Tables(spark, folder)["signals"], str(tmp_path / "store"))
    assert (
        corrections.get_feed_store(spark, str(tmp_path / "store")).read().count() == 10
    )
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 1)
    ]


def test_initial_load_counts_records_once(spark, folder, lookups, tmp_path):
    corrections.start_store(Tables(spark, folder)["signals"], str(tmp_path / "store"))
    assert ["Sample" in plan for plan in lookups] == [False, True]


def test_small_upsert_scans_store_once(spark, plans, tmp_path):
    store_path = str(tmp_path / "store")
    null_row = (5, None, None, None, None, None)
    corrections.start_store(
        table(spark, "signals", [*parse_track("A@0 A@5"), null_row] * 2), store_path
    )
    # The export lines are synthetic test data.
    raw_lines = ["1001,1,2025-03-03T00:00:00Z,9,data", "7,,,3,", "7,,,4,", None]
    lines = table(
        spark,
        "signal_lines",
        [(i, "f", "csv", text) for i, text in enumerate(raw_lines)],
    )
    corrections.merge_corrections(lines, store_path, str(tmp_path / "report"))
    stored = (
        corrections.get_feed_store(spark, store_path)
        .read()
        .select("record_id", "cell_id")
    )
    assert_same_table(stored, [(5, None), (7, 4), (1001, 9), (1002, 1)])
    # One scan each for the store, the superseded IDs and the new rows.
    assert [plan.count("FileScan") for plan in plans if "LeftAnti" in plan] == [3]


def test_merge_retry_after_publish_does_not_duplicate_inserts(spark, tmp_path, stop_at):
    store_path = str(tmp_path / "store")
    report_path = str(tmp_path / "report")
    corrections.start_store(table(spark, "signals", parse_track("A@0")), store_path)
    # The export lines are synthetic test data.
    lines = table(
        spark, "signal_lines", [(1, "f", "csv", "7,,,,"), (2, "f", "csv", "8,,,,")]
    )
    stop_at(workspace, "touch", lambda spark, path: path.endswith("_applied"))
    with pytest.raises(InterruptedError):
        corrections.merge_corrections(lines, store_path, report_path)
    corrections.merge_corrections(lines, store_path, report_path)
    stored = corrections.get_feed_store(spark, store_path).read()
    assert_same_table(stored.select("record_id"), [(7,), (8,), (1001,)])


def test_initial_load_avoids_range_partitioning(spark, plans, tmp_path):
    rows = [*parse_track("A@0 A@5 A@1440"), (5, None, None, None, None, None)]
    # Synthetic record that simulates a faulty clock.
    far_future_ts = F.timestamp_seconds(F.lit(300_000_000_000))
    outlier_df = table(spark, "signals", parse_track("A@0", 2)).withColumn(
        "ts", far_future_ts
    )
    signals = table(spark, "signals", rows * 2).unionByName(outlier_df)
    corrections.start_store(signals, str(tmp_path / "store"))
    stored = corrections.get_feed_store(spark, str(tmp_path / "store")).read()
    assert_same_table(
        stored.select("record_id"), signals.select("record_id").distinct()
    )
    assert not any("rangepartitioning" in plan for plan in plans)


def test_empty_feed_creates_empty_store(spark, tmp_path):
    corrections.start_store(table(spark, "signals", []), str(tmp_path / "store"))
    assert corrections.get_feed_store(spark, str(tmp_path / "store")).read().isEmpty()
