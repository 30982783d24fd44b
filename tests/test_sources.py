"""Tests for readers, writers, the export parser, the partitioned store and the shared workspace."""

import shutil
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from cellwake.sources import exports, readers, workspace, writers
from cellwake.sources.store import PartitionedStore
from tests.build import at, table, parse_track
from tests.compare import (
    assert_same_table,
    list_data_files,
    plain,
    find_rewritten_partitions,
)

RECORD_TS = datetime(2025, 3, 3, 8, 5)
ID_ONLY_RECORD = (1, None, None, None, None)

# All lines are synthetic test data, and most are intentionally invalid.
CSV_LINES = {
    "1,2,2025-03-03T08:05:00Z,3, Data ": (1, 2, RECORD_TS, 3, " Data "),
    '"1","","2025-03-03T16:05:00+08:00","-3","a,""b"" 拒绝"': (
        1,
        None,
        RECORD_TS,
        -3,
        'a,"b" 拒绝',
    ),
    "1,,2025-03-03T08:05:00.000001Z,,": (
        1,
        None,
        RECORD_TS.replace(microsecond=1),
        None,
        None,
    ),
    "-9223372036854775808,,,,": (-(2**63), *ID_ONLY_RECORD[1:]),
    '1,,,,"' + 'x""' * 50_000 + '"': (*ID_ONLY_RECORD[:4], 'x"' * 50_000),
    "record_id,user_id,ts,cell_id,event_type": "skipped",
    "   ": "skipped",
    None: "skipped",
    "1,,,": "malformed",
    "1,,,,,": "malformed",
    '1,,,,"cut': "malformed",
    '1,,,,"a"b': "malformed",
    ",2,,,": "no_record_id",
    "9223372036854775808,,,,": "bad_record_id",
    "1, 2,,,": "bad_user_id",
    "1,,,3.0,": "bad_cell_id",
    "1,,2025-02-29T00:00:00Z,,": "bad_ts",
    "1,,2025-03-03T24:00:00Z,,": "bad_ts",
    "1,,2025-03-03T08:05:60Z,,": "bad_ts",
    "1,,2025-03-03T08:05:00,,": "bad_ts",
    "1,,2025-03-03T08:05:00+25:00,,": "bad_ts",
    "1,,2025-03-03T08:05:00.1234567Z,,": "bad_ts",
}
JSON_LINES = {
    '{"ts": "2025-03-03T07:05:00-01:00", "record_id": 1, "x": [{}]}': (
        1,
        None,
        RECORD_TS,
        None,
        None,
    ),
    ' {"record_id": 1, "user_id": null, "event_type": "\\u62d2"} ': (
        *ID_ONLY_RECORD[:4],
        "拒",
    ),
    '{"record_id": 1, "event_type": "", "USER_ID": 2}': (*ID_ONLY_RECORD[:4], ""),
    '{"record_id": 1, "note": 1e999, "big": ' + "9" * 60 + "}": ID_ONLY_RECORD,
    '{"record_id": 1, "x": {"a": 1, "a": 2}, "x": 3}': ID_ONLY_RECORD,
    "": "skipped",
    "record_id,user_id,ts,cell_id,event_type": "malformed",
    '{"record_id": 1': "malformed",
    '{"record_id": 1} trailing': "malformed",
    '{"record_id": 1}, {"record_id": 2}': "malformed",
    '{"record_id": 1}]': "malformed",
    '[{"record_id": 1}]': "malformed",
    "null": "malformed",
    "7": "malformed",
    "{'record_id': 1}": "malformed",
    '{"record_id": "1"}': "wrong_type",
    '{"record_id": 1.5}': "wrong_type",
    '{"record_id": 9223372036854775808}': "wrong_type",
    '{"record_id": 1, "ts": 1741000000}': "wrong_type",
    '{"record_id": 1, "event_type": 7}': "wrong_type",
    '{"user_id": 2}': "no_record_id",
    '{"record_id": 1, "ts": ""}': "bad_ts",
}


@pytest.mark.parametrize(
    ("fmt", "cases"),
    [
        ("csv", CSV_LINES),
        ("json", JSON_LINES),
        ("CSV", {"1,,,,": "unknown_format", "": "skipped"}),
    ],
)
def test_parse_lines_returns_values_or_rejection_reason(spark, fmt, cases):
    lines = table(spark, "fmt STRING, raw_line STRING", [(fmt, line) for line in cases])
    actual = {}
    for row in plain(exports.parse_lines(lines)).to_pylist():
        _, line, *values, status, reason = row.values()
        actual[line] = tuple(values) if status == "accepted" else reason or status
    assert actual == cases


@pytest.mark.parametrize("fmt", readers.FORMATS)
def test_signals_round_trip_with_microsecond_precision(spark, tmp_path, fmt):
    rows = [
        (1, -5, at(0, 1), 2**62, 'a "b", é', at(5)),
        (2, None, None, None, None, at(5)),
    ]
    options = {
        "header": True,
        "escape": '"',
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    table(spark, "signals", rows).write.save(str(tmp_path / fmt), format=fmt, **options)
    assert_same_table(readers.read_signals(spark, str(tmp_path / fmt), fmt), rows)


def test_read_signals_rejects_unknown_format(spark):
    with pytest.raises(ValueError, match="xml"):
        readers.read_signals(spark, "anywhere", "xml")


def test_write_by_day_overwrites_only_affected_partitions(spark, tmp_path):
    null_ts_row = (9, 1, None, 1, None, at(0))
    writers.write_by_day(
        table(spark, "signals", [*parse_track("A@1439 A@1440"), null_ts_row]),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path)
    stored = writers.write_by_day(
        table(spark, "signals", parse_track("B@1500", 2)), str(tmp_path)
    )
    assert find_rewritten_partitions(files_before, tmp_path) == {"day=2025-03-04"}
    expected = [(9, None), (1001, date(2025, 3, 3)), (2001, date(2025, 3, 4))]
    assert_same_table(stored.select("record_id", "day"), expected)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            writers.write_table(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


@pytest.fixture
def store(spark, tmp_path):
    populated_store = PartitionedStore(
        spark, str(tmp_path), "value INT, part INT", by="part"
    )
    rows = [(10, 1), (11, 1), (20, 2), (30, None), (40, 4)]
    populated_store.replace([1, 2, None, 4], table(spark, populated_store.schema, rows))
    return populated_store


def test_store_supports_in_place_update_and_empty_partitions(store, tmp_path):
    store.replace([1, 2, None], store.read([1, 2, None]).where("value = 11"))
    assert_same_table(store.read(), [(11, 1), (40, 4)])
    assert not list(tmp_path.glob("_staging/*/*/*"))


def test_recovery_completes_interrupted_publish_exactly_once(store, tmp_path, stop_at):
    stop_at(PartitionedStore, "_publish")
    with pytest.raises(InterruptedError):
        store.replace([1, 2], store.read([1, 2]).where("value = 11"))
    # Simulate the worst-case failure: the old files are deleted and the new ones are not yet in place.
    shutil.rmtree(tmp_path / "part=1")
    store.recover()
    assert_same_table(store.read(), [(11, 1), (30, None), (40, 4)])
    store.replace([1], store.read([1]).selectExpr("value + 1 AS value", "part"))
    store.recover()
    assert_same_table(store.read([1]), [(12, 1)])


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/x/"})
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_cluster_session({}))


def test_scratch_tables_are_deleted_on_replace_and_on_exit(spark):
    with workspace.ScratchSpace() as scratch:
        first = scratch.table(spark.range(3))
        second = scratch.replace(first, first.where("id > 0"))
        assert not workspace.exists(spark, first.inputFiles()[0])
        assert second.count() == 2
    assert not workspace.exists(spark, second.inputFiles()[0])
