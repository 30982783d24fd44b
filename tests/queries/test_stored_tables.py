"""Test the tables that queries write in addition to their returned results."""

import pyarrow.dataset as ds

from tests.city import covers_queries


def read_stored_rows(path):
    return ds.dataset(path, partitioning="hive").to_table().to_pylist()


@covers_queries("cleaning_funnel")
def test_quarantine_accounts_for_all_dropped_rows(city, query):
    dropped = city.sql(
        "SELECT record_id, outcome FROM record_outcomes WHERE outcome != 'kept'"
    )
    quarantined = [
        (row["record_id"], row["outcome"])
        for row in read_stored_rows(city.output(query))
        for _ in range(row["n_rows"])
    ]
    assert sorted(quarantined) == sorted(zip(dropped.record_id, dropped.outcome))


@covers_queries("cell_registry_history")
def test_changes_with_null_timestamp_are_quarantined(city, query):
    null_ts_changes = city.sql(
        "SELECT change_id FROM cell_changes WHERE effective_ts IS NULL"
    )
    quarantined_ids = [
        row["change_id"] for row in read_stored_rows(city.output(query) / "quarantine")
    ]
    assert sorted(quarantined_ids) == sorted(null_ts_changes.change_id)


@covers_queries("release_od_by_slot", "pseudonymised_export")
def test_release_contains_only_result_partitioned_by_utc_date(city, query, result):
    rows = read_stored_rows(city.output(query))
    assert len(rows) == len(result)
    assert all(list(row) == [*result, "day"] for row in rows)
    assert all(row["day"] == row["slot_start"].date().isoformat() for row in rows)
