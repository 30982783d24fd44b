"""The stay refresh selects its records without a shuffle and finalizes each user once."""

from datetime import date

from cellwake.jobs import deliveries, stay_refresh
from cellwake.operators import segmentation, timeline
from cellwake.plans.tables import Tables
from tests.build import at, table, parse_track
from tests.compare import assert_same_table


def test_records_are_shuffled_only_for_cleaning(spark, folder, plans, tmp_path):
    tables = Tables(spark, folder)
    output_path = str(tmp_path / "out")
    stay_refresh.refresh_stays(
        tables["signals"], tables["cells"], [date(2025, 3, 3)], output_path
    )
    assert_same_table(
        stay_refresh.get_stay_store(spark, output_path).read().drop("day"),
        tables.stays(),
    )
    # The only exact semi join filters visit segments, which are far fewer than the records.
    assert [plan.count("LeftSemi") for plan in plans if "slice_no" in plan] == [1]


def test_only_users_with_long_visits_are_reprocessed(
    spark, cells, tmp_path, monkeypatch
):
    last_day_start = 3 * 1440
    long_stay = parse_track(
        " ".join(f"A@{minute}" for minute in range(600, last_day_start + 600, 50)), 1
    )
    short_stays = parse_track(
        f"B@600 B@630 C@{last_day_start + 600} C@{last_day_start + 630}", 2
    )
    invalid_rows = [
        (1, None, at(0), 1, None, at(last_day_start)),
        (2, 2, None, 1, None, at(last_day_start)),
    ]
    signals = table(spark, "signals", long_stay + short_stays * 2 + invalid_rows)
    days = deliveries.list_delivery_days(signals)
    stay_refresh.refresh_stays(signals, cells, days[:-1], str(tmp_path))
    users_by_pass = []
    original_join_pieces = segmentation.join_pieces

    def spy_join_pieces(pieces, limits):
        users_by_pass.append({row.user_id for row in pieces.collect()})
        return original_join_pieces(pieces, limits)

    monkeypatch.setattr(segmentation, "join_pieces", spy_join_pieces)
    stay_refresh.refresh_stays(signals, cells, days, str(tmp_path))
    assert users_by_pass == [{1, 2}, {1}]
    stored = stay_refresh.get_stay_store(spark, str(tmp_path)).read().drop("day")
    assert_same_table(stored, segmentation.detect_stays_from_signals(signals, cells))


def test_refresh_reuses_row_counts_from_merge(spark, cells, tmp_path, monkeypatch):
    invalid_rows = [
        (1, None, at(0), 1, None, at(1440)),
        (2, 1, None, 1, None, at(2880)),
    ]
    signals = table(
        spark,
        "signals",
        parse_track("A@1400 A@1430 A@1441 A@1470 A@1500") * 2 + invalid_rows,
    )
    row_counts = []
    original_plan_cuts = timeline.plan_cuts

    def spy_plan_cuts(df, n_rows=None):
        row_counts.append((n_rows, df.count()))
        return original_plan_cuts(df, n_rows)

    with monkeypatch.context() as patch:
        patch.setattr(timeline, "plan_cuts", spy_plan_cuts)
        for day in deliveries.list_delivery_days(signals):
            stay_refresh.refresh_stays(signals, cells, [day], str(tmp_path))
    assert (5, 5) in row_counts
    assert all(reported == actual for reported, actual in row_counts)
    stored = stay_refresh.get_stay_store(spark, str(tmp_path)).read().drop("day")
    assert_same_table(stored, segmentation.detect_stays_from_signals(signals, cells))
