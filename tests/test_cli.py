"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from cellwake import cli
from cellwake.streaming import presence, silence
from tests.build import CELLS, at, parse_track, write_tables
from tests.compare import assert_same_table

ROWS = parse_track("A@0 A@30 C@60 C@70 C@600 C@630")


@pytest.fixture
def tables(spark, tmp_path):
    zones = [(101, None, None, None, None, None, None)]
    # The export line is synthetic test data.
    return write_tables(
        tmp_path / "tables",
        signals=ROWS,
        cells=CELLS,
        zones=zones,
        subscribers=[(1, "machine", None, None, at(0))],
        signal_lines=[(1, "a.csv", "csv", "7,,,,")],
    )


@pytest.fixture
def csv_inputs(tmp_path):
    def write_csv(path, header, rows):
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join([header, *(",".join(map(str, row)) for row in rows)]))

    write_csv(
        tmp_path / "feed/1.csv",
        "record_id,user_id,ts,cell_id,event_type,received_ts",
        ROWS,
    )
    write_csv(tmp_path / "cells.csv", "cell_id,lon,lat,zone_id", CELLS)
    return f"{tmp_path}/feed --cells {tmp_path}/cells.csv --format csv --output {tmp_path}/out"


def run(command):
    cli.main(command.split())


def test_rerun_with_different_thresholds_overwrites_od_matrix(
    spark, csv_inputs, tmp_path
):
    run(f"od-matrix --signals {csv_inputs} --min-dwell-s 600")
    assert_same_table(spark.read.parquet(f"{tmp_path}/out"), [(101, 102, 1, 1)])
    run(f"od-matrix --signals {csv_inputs}")
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_commute_matrix_accepts_hour_ranges(spark, csv_inputs, tmp_path):
    run(f"commute-matrix --signals {csv_inputs} --night 9 12 --work 23 2")
    assert_same_table(spark.read.parquet(f"{tmp_path}/out"), [(102, 101, 1)])


def test_streaming_job_reads_csv_until_feed_is_closed(spark, csv_inputs, tmp_path):
    run(f"close-feed --landing {tmp_path}/feed --format csv")
    run(f"live-presence --landing {csv_inputs} --slot-s 7200 --delay-s 60")
    expected = [(at(0), 101, 1), (at(0), 102, 1), (at(600), 102, 1)]
    assert_same_table(presence.read_presence(spark, f"{tmp_path}/out"), expected)


def test_live_machines_uses_configured_silence_timeout(spark, tables, tmp_path):
    landing_arg = f"--landing {tmp_path}/feed"
    spark.read.parquet(f"{tables}/signals.parquet").write.parquet(f"{tmp_path}/feed")
    run(f"close-feed {landing_arg}")
    subscribers_arg = f"--subscribers {tables}/subscribers.parquet"
    run(
        f"live-machines {landing_arg} {subscribers_arg} --output {tmp_path}/out --silence-s 3600"
    )
    assert_same_table(
        silence.read_alarms(spark, f"{tmp_path}/out"), [(1, at(70), at(130), at(600))]
    )


def test_named_query_accepts_query_specific_parameters(spark, tables, tmp_path):
    period_arg = "--period 2025-03-03/2025-03-04"
    run(
        f"query presence_anomalies --tables {tables} {period_arg} --result {tmp_path}/out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 48


def test_erase_deletes_archived_records(spark, tables, tmp_path):
    archive_arg = f"--archive {tmp_path}/archive"
    run(f"archive {archive_arg} --signals {tables}/signals.parquet")
    run(
        f"erase {archive_arg} --subscribers {tables}/subscribers.parquet --report {tmp_path}/out"
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/out"), [(at(0).date(), 6, 6, 1, 0)]
    )


def test_corrections_are_merged_into_initialized_store(spark, tables, tmp_path):
    store_arg = f"--store {tmp_path}/store"
    lines_arg = f"--signal-lines {tables}/signal_lines.parquet"
    run(f"start-store {store_arg} --signals {tables}/signals.parquet")
    run(f"merge-corrections {store_arg} {lines_arg} --report {tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/store").count() == 7


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "frequent_zone_sequences" in capsys.readouterr().out
