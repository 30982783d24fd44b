"""A merge shuffles new records once, plus only the stored records that conflict with them."""

from datetime import date

from cellwake.jobs import deliveries
from cellwake.operators import shuffles
from tests.build import at, table, parse_track
from tests.compare import assert_same_table


def test_late_record_does_not_reshuffle_its_day_partition(spark, plans, tmp_path):
    late_record, superseded, other = parse_track("B@0+1440 A@0 A@5")
    signals = table(spark, "signals", [late_record, superseded, other])
    for day in (3, 4):
        deliveries.merge_deliveries(signals, [date(2025, 3, day)], str(tmp_path))
    assert_same_table(
        deliveries.get_record_store(spark, str(tmp_path)).read().drop("day"),
        [late_record, other],
    )
    assert not any("hashpartitioning(day" in plan for plan in plans)


def test_merge_size_is_estimated_without_joining_store(spark, lookups, tmp_path):
    signals = table(
        spark, "signals", parse_track("B@0+1440 A@0 A@5 A@1440 A@1441 A@1442 A@1443")
    )
    deliveries.merge_deliveries(signals, [date(2025, 3, 3)], str(tmp_path))
    lookups.clear()
    deliveries.merge_deliveries(signals, [date(2025, 3, 4)], str(tmp_path))
    # One query each for the delivery's days, the store's days and the hot-key detection sample.
    assert len(lookups) == 3
    assert not any("Join" in plan for plan in lookups)


def test_merge_handles_hot_keys_and_deliveries_without_valid_rows(
    spark, plans, tmp_path
):
    late_record, superseded, other = parse_track("B@0+4320 A@0 A@5")
    invalid_rows = [
        (1, None, at(0), 1, None, at(1440)),
        (2, 1, None, 1, None, at(1440)),
    ] * 2
    signals = table(
        spark, "signals", [superseded, other, *invalid_rows, *[late_record] * 40]
    )
    for day in (3, 4, 5, 6):
        deliveries.merge_deliveries(signals, [date(2025, 3, day)], str(tmp_path))
    assert_same_table(
        deliveries.get_record_store(spark, str(tmp_path)).read().drop("day"),
        [late_record, other],
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("delivery_day"),
        invalid_rows,
    )
    assert sum("partial_min_by" in plan for plan in plans) == 1


def test_merge_does_not_range_partition_conflicting_records(spark, plans, tmp_path):
    late_record, superseded, *others = parse_track("B@0+1440 A@0 A@5 A@1440")
    signals = table(spark, "signals", [late_record, superseded, *others] * 2)
    for day in (3, 4):
        deliveries.merge_deliveries(signals, [date(2025, 3, day)], str(tmp_path))
    stored = deliveries.get_record_store(spark, str(tmp_path)).read().drop("day")
    assert_same_table(stored, [late_record, *others])
    assert not any("rangepartitioning" in plan for plan in plans)


def test_repartition_by_day_balances_rows_with_few_days_per_partition(spark):
    rows_per_day = {date(2025, 3, 3): 3000, None: 500, date(2025, 3, 4): 500}
    day_expr = "CASE WHEN id < 3000 THEN DATE'2025-03-03' WHEN id < 3500 THEN DATE'2025-03-04' END"
    df = spark.range(4000).selectExpr("id", f"{day_expr} AS day")
    partitions = (
        shuffles.repartition_by_day(df, ["id"], rows_per_day, 4).rdd.glom().collect()
    )
    assert sum(map(len, partitions)) == 4000
    assert all(850 < len(partition) < 1150 for partition in partitions)
    assert [len({row.day for row in partition}) for partition in partitions] == [
        1,
        1,
        1,
        2,
    ]
    assert shuffles.repartition_by_day(df, ["id"], {}, 4).count() == 4000
