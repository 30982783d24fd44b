"""Tests for batch jobs: idempotency, replay, failure recovery and which partitions get rewritten."""

import gzip
from datetime import date, timedelta

import pytest

from cellwake.jobs import archive, corrections, deliveries, ingest, stay_refresh
from cellwake.operators import segmentation
from cellwake.plans import feed
from cellwake.sources import workspace, writers
from cellwake.sources.store import DeliveryLedger, PartitionedStore
from tests.build import at, table, parse_track, write_tables
from tests.compare import assert_same_table, list_data_files, find_rewritten_partitions

MINUTES_PER_DAY = 1440
DAYS = [date(2025, 3, 3) + timedelta(n) for n in range(7)]


def test_ingest_loads_each_file_once_after_interruption(spark, tmp_path, stop_at):
    # The export lines are synthetic test data, including the malformed one.
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    lines = [
        "record_id,user_id,ts,cell_id,event_type",
        "1,7,2025-03-03T08:00:00Z,1,sms",
        "",
        "1,7",
    ]
    (landing_dir / "probe 1+2.csv").write_bytes("\r\n".join(lines).encode())
    ingest.ingest_folder(spark, str(landing_dir), output_dir)

    (landing_dir / "b.json.gz").write_bytes(
        gzip.compress(b'{"record_id": 2}\n{"record_id": 2}\n')
    )
    stop_at(
        writers,
        "write_partitions",
        lambda df, path, *partition_cols, **_: path.endswith("ledger"),
    )
    with pytest.raises(InterruptedError):
        ingest.ingest_folder(spark, str(landing_dir), output_dir)
    for _ in range(2):
        records = ingest.ingest_folder(spark, str(landing_dir), output_dir)

    expected = [("probe 1+2.csv", "sms", DAYS[0]), *[("b.json.gz", None, None)] * 2]
    assert_same_table(records.select("file_name", "event_type", "day"), expected)
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    assert_same_table(quarantine, [("probe 1+2.csv", "1,7", "malformed", 0)])
    counts = ingest.read_ledger(spark, output_dir).select(
        "n_lines", "n_accepted", "n_skipped"
    )
    assert_same_table(counts, [(4, 1, 2), (2, 2, 0)])


def test_late_delivery_replaces_row_and_rewrites_only_affected_partitions(
    spark, tmp_path, stop_at
):
    late_replacement, first, second = parse_track(
        f"B@0+{2 * MINUTES_PER_DAY} A@0 A@{MINUTES_PER_DAY}"
    )
    invalid = (5, None, at(0), 1, None, at(2 * MINUTES_PER_DAY))
    signals = table(spark, "signals", [first, first, second, late_replacement, invalid])
    deliveries.merge_deliveries(signals, DAYS[:2], str(tmp_path))
    store = deliveries.get_record_store(spark, str(tmp_path))
    assert_same_table(store.read().drop("day"), [first, second])

    files_before = list_data_files(tmp_path / "records")
    stop_at(DeliveryLedger, "record")
    with pytest.raises(InterruptedError):
        deliveries.merge_deliveries(signals, DAYS[:3], str(tmp_path))
    deliveries.merge_deliveries(signals, DAYS[:3], str(tmp_path))
    assert_same_table(store.read().drop("day"), [late_replacement, second])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "quarantine")), [(*invalid, DAYS[2])]
    )
    assert find_rewritten_partitions(files_before, tmp_path / "records") == {
        "day=2025-03-03"
    }

    files_before = list_data_files(tmp_path / "records")
    deliveries.merge_deliveries(signals, DAYS[:3], str(tmp_path))
    assert not find_rewritten_partitions(files_before, tmp_path / "records")


def test_corrections_move_records_across_partitions_and_recover_from_interruption(
    spark, tmp_path, stop_at
):
    store_path = str(tmp_path / "store")
    corrections.start_store(
        table(
            spark,
            "signals",
            parse_track(f"A@0 A@{MINUTES_PER_DAY} A@{2 * MINUTES_PER_DAY}") * 2,
        ),
        store_path,
    )
    # The export lines are synthetic test data.
    raw_lines = [
        "1001,1,2025-03-03T00:00:00Z,9,data",
        "1001,1,2025-03-04T00:00:00Z,,data",
        "1003,1,2025-03-05T08:00:00+08:00,1,data",
        "7,,,,",
        "junk",
    ]
    lines = table(
        spark,
        "signal_lines",
        [(i, "f", "csv", line) for i, line in enumerate(raw_lines)],
    )
    files_before = list_data_files(tmp_path / "store")
    stop_at(PartitionedStore, "_publish")
    with pytest.raises(InterruptedError):
        corrections.merge_corrections(lines, store_path, str(tmp_path / "first"))

    changes = corrections.merge_corrections(lines, store_path, str(tmp_path / "first"))
    assert_same_table(
        changes.select("record_id", "action"), [(1001, "updated"), (7, "inserted")]
    )
    stored = (
        corrections.get_feed_store(spark, store_path)
        .read()
        .select("record_id", "cell_id", "day")
    )
    expected = [
        (7, None, None),
        (1001, None, DAYS[1]),
        (1002, 1, DAYS[1]),
        (1003, 1, DAYS[2]),
    ]
    assert_same_table(stored, expected)
    assert "day=2025-03-05" not in find_rewritten_partitions(
        files_before, tmp_path / "store"
    )
    assert corrections.merge_corrections(
        lines, store_path, str(tmp_path / "second")
    ).isEmpty()


def test_repeated_merges_into_same_output_insert_only_new_records(spark, tmp_path):
    # The export lines are synthetic test data.
    lines = [(1, "f", "csv", "7,,,,"), (2, "f", "csv", "8,,,,")]
    output_dir = str(tmp_path / "out")
    first_input = write_tables(
        tmp_path / "first", signals=parse_track("A@0"), signal_lines=lines[:1]
    )
    second_input = write_tables(
        tmp_path / "second", signals=parse_track("A@0"), signal_lines=lines
    )
    for tables, expected_inserts in [
        (first_input, [(7,)]),
        (second_input, [(8,)]),
        (second_input, []),
    ]:
        changes = feed.merge_corrected_exports(spark, tables, output_dir)
        assert_same_table(changes.select("record_id"), expected_inserts)
    stored = corrections.get_feed_store(spark, f"{output_dir}/records").read()
    assert_same_table(stored.select("record_id"), [(7,), (8,), (1001,)])


def test_exports_with_long_file_names_load_once(spark, tmp_path):
    # The export lines are synthetic test data.
    file_names = ["é /" * 84, "x" * 250, "~" + "0" * 64, "short"]
    lines = [(i, name, "csv", f"{i},,,,a b") for i, name in enumerate(file_names)]
    lines += [(8, file_names[0], "csv", None), (9, "other", "y" * 300, "9,,,,")]
    tables = write_tables(tmp_path / "in", signal_lines=lines)
    for _ in range(2):
        records = feed.ingest_signal_files(spark, tables, str(tmp_path / "out"))
        assert_same_table(
            records.select("file_name", "event_type"),
            [(name, "a b") for name in file_names],
        )


@pytest.mark.parametrize(
    "stop",
    [
        (workspace, "touch", lambda spark, path: path.endswith("_ready")),
        (PartitionedStore, "_publish"),
        (writers, "write_table", lambda df, path: path.endswith("_staging/rows")),
    ],
    ids=["before ready", "after ready", "after publishing"],
)
def test_interrupted_erasure_resumes_and_removes_all_copies(
    spark, tmp_path, stop_at, stop
):
    retained_rows = [
        *parse_track(f"A@0 A@{MINUTES_PER_DAY}", 1),
        (9, None, at(0), 1, None, at(0)),
    ]
    erased_rows = [
        *parse_track(f"A@0 A@{2 * MINUTES_PER_DAY}", 2),
        (8, 2, None, 1, None, at(0)),
    ]
    writers.write_by_day(
        table(spark, "signals", retained_rows + erased_rows), str(tmp_path)
    )
    files_before = list_data_files(tmp_path)
    users = table(spark, "user_id BIGINT", [(2,), (2,), (404,)])

    def read_user_ids_on_disk():
        df = spark.read.schema("user_id BIGINT").parquet(
            *map(str, tmp_path.rglob("*.parquet"))
        )
        return {row.user_id for row in df.collect()}

    stop_at(*stop)
    with pytest.raises(InterruptedError):
        archive.erase_users(str(tmp_path), users)
    report = archive.erase_users(str(tmp_path), users)
    emptied_partitions = [(DAYS[2], 1, 1, 1, 0), (None, 1, 1, 1, 0)]
    assert_same_table(
        report, [(DAYS[0], 3, 1, 1, 2), (DAYS[1], 1, 0, 0, 1), *emptied_partitions]
    )
    assert_same_table(spark.read.parquet(str(tmp_path)).drop("day"), retained_rows)
    assert read_user_ids_on_disk() == {1, None}
    assert "day=2025-03-04" not in find_rewritten_partitions(files_before, tmp_path)

    assert archive.erase_users(str(tmp_path), users).where("n_erased > 0").isEmpty()
    archive.erase_users(str(tmp_path), table(spark, "user_id BIGINT", [(1,)]))
    assert read_user_ids_on_disk() == {None}


def test_erasure_raises_on_orphaned_staging_directory(spark, tmp_path):
    writers.write_by_day(table(spark, "signals", parse_track("A@0")), str(tmp_path))
    (tmp_path / ".spark-staging-0").mkdir()
    with pytest.raises(RuntimeError, match="spark-staging-0"):
        archive.erase_users(str(tmp_path), table(spark, "user_id BIGINT", [(2,)]))


def test_incremental_refresh_reads_only_partitions_of_affected_visits(
    spark, cells, tmp_path, monkeypatch
):
    daily_stays = " ".join(
        f"B@{day * MINUTES_PER_DAY + 600} B@{day * MINUTES_PER_DAY + 630}"
        for day in range(16)
    )
    long_stay = " ".join(
        f"A@{minute}"
        for minute in range(17 * MINUTES_PER_DAY + 600, 20 * MINUTES_PER_DAY + 700, 50)
    )
    signals = table(spark, "signals", parse_track(f"{daily_stays} {long_stay}"))
    days = deliveries.list_delivery_days(signals)
    stay_refresh.refresh_stays(signals, cells, days[:-1], str(tmp_path))
    days_read = set()
    original_read = PartitionedStore.read
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedStore,
            "read",
            lambda store, days: days_read.update(days) or original_read(store, days),
        )
        stay_refresh.refresh_stays(signals, cells, days, str(tmp_path))
    assert min(days_read) >= DAYS[0] + timedelta(16)
    stored = stay_refresh.get_stay_store(spark, str(tmp_path)).read().drop("day")
    assert_same_table(stored, segmentation.detect_stays_from_signals(signals, cells))


def test_incremental_refresh_matches_full_recompute_after_each_run(
    spark, cells, tmp_path, stop_at
):
    delay = f"+{4 * MINUTES_PER_DAY}"
    tracks = {
        "extended across midnight": f"A@1400 A@1430 A@1450{delay}",
        "split": f"A@1400 A@1430 A@1450 A@1480 C@1440{delay}",
        "joined": f"A@1380 A@1400 A@1480 A@1500 A@1441{delay}",
        "removed": f"A@10 A@30 C@20{delay}",
        "replaced by a lower record": f"C@30{delay} A@10 A@30",
        "mended by drift seen the next day": f"A@1390 A@1410 Z@1430 A@1450{delay}",
        "shortened by ping-pong of the day before": f"B@1441 A@1442 A@1461 A@1439{delay}",
        "several days long": " ".join(
            f"A@{m}" for m in range(0, 3 * MINUTES_PER_DAY, 60)
        )
        + f" A@1470{delay}",
        "several days long and split": " ".join(
            f"A@{m}" for m in range(0, 3 * MINUTES_PER_DAY, 60)
        )
        + f" C@2910{delay}",
        "untouched": f"B@{3 * MINUTES_PER_DAY + 600} B@{3 * MINUTES_PER_DAY + 630}",
    }
    rows = [
        row
        for user, track in enumerate(tracks.values())
        for row in parse_track(track, user)
    ]
    signals = table(spark, "signals", rows)
    output_dir = str(tmp_path)

    def refresh_and_compare(days):
        stay_refresh.refresh_stays(signals, cells, days, output_dir)
        expected = segmentation.detect_stays_from_signals(
            deliveries.filter_by_delivery_days(signals, days), cells
        )
        assert_same_table(
            stay_refresh.get_stay_store(spark, output_dir).read().drop("day"), expected
        )

    refresh_and_compare(DAYS[:4])
    files_before = {
        name: list_data_files(tmp_path / name) for name in ("pieces", "stays")
    }
    stop_at(PartitionedStore, "_publish", lambda store: store.path.endswith("stays"))
    with pytest.raises(InterruptedError):
        stay_refresh.refresh_stays(signals, cells, DAYS, output_dir)
    refresh_and_compare(DAYS)
    for name, files in files_before.items():
        assert "day=2025-03-06" not in find_rewritten_partitions(files, tmp_path / name)
