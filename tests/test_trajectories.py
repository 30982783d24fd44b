"""Boundary tests for cleaning and segmentation thresholds. Each case uses a separate user ID."""

from collections import defaultdict

import pytest

from cellwake.operators import anchors, cleaning, segmentation
from cellwake.settings import AnchorHours, Thresholds
from tests.build import CELL_IDS, MONDAY, at, table, parse_track
from tests.compare import assert_same_table, to_pandas, to_named_tuples

CELL_NAMES = {cell_id: name for name, cell_id in CELL_IDS.items()}


def minute(ts):
    return f"{(ts - MONDAY).total_seconds() / 60:g}"


def point(row):
    return f"{CELL_NAMES[row.cell_id]}@{minute(row.ts)}"


def visit(row):
    return f"{CELL_NAMES[row.cell_id]}@{minute(row.start_ts)}-{minute(row.end_ts)}x{row.n_records}"


@pytest.fixture
def check(spark, cells):
    """Return a helper that runs an operator on all cases and checks each user's formatted rows."""

    def assert_cases(operator, format_row, sort_col, cases):
        rows = [
            row
            for user_id, track in enumerate(cases)
            for row in parse_track(track, user_id)
        ]
        points = cleaning.locate(table(spark, "signals", rows[::-1]), cells)
        actual_by_user = defaultdict(list)
        for row in to_named_tuples(to_pandas(operator(points)).sort_values(sort_col)):
            actual_by_user[row.user_id].append(format_row(row))
        assert {
            track: " ".join(actual_by_user[user_id])
            for user_id, track in enumerate(cases)
        } == cases

    return assert_cases


def test_deduplicate_keeps_lowest_record_id_per_timestamp(check):
    check(
        cleaning.deduplicate, point, "ts", {"B@0 A@0 A@5": "B@0 A@5", "A@0 A@0": "A@0"}
    )


def test_drift_requires_high_inbound_and_outbound_speed(check):
    cases = {
        "A@0 Z@5 A@10": "A@0 A@10",
        "A@0 Z@5": "A@0 Z@5",
        "A@0 Z@5 A@200": "A@0 Z@5 A@200",
        "A@0 Z@5 Z@10 A@15": "A@0 Z@5 Z@10 A@15",
        "A@0 Z@1 A@2 Z@3 A@4 Z@5 A@6 Z@7 A@8 Z@9": "A@0 Z@9",
        "A@0 C@0.42 A@0.84": "A@0 A@0.84",
        "A@0 C@0.43 A@0.86": "A@0 C@0.43 A@0.86",
    }
    check(cleaning.drop_drift, point, "ts", cases)


def test_ping_pong_is_detected_in_a_single_pass(check):
    cases = {
        "A@0 B@5 A@10": "A@0 A@10",
        "A@0 B@5 A@10.001": "A@0 B@5 A@10.001",
        "A@0 B@1 B@2 A@3": "A@0 B@1 B@2 A@3",
        "A@0 B@1 A@2 B@3 A@4": "A@0 A@4",
        "A@1435 B@1440 A@1445": "A@1435 A@1445",
    }
    check(cleaning.drop_ping_pong, point, "ts", cases)


def test_cleaning_rules_apply_in_order(spark, cells):
    rows = [
        *parse_track("A@0 Z@1 B@2 A@3", user_id=1),
        (1, 2, at(0), None, "an invalid row does not win its instant", at(0)),
        (2, 2, at(0), 1, None, at(0)),
        (3, 2, at(5), 404, "an unlocated row does", at(5)),
        (4, 2, at(5), 1, None, at(5)),
    ]
    signals = table(spark, "signals", rows + rows[:1])
    assert_same_table(
        cleaning.clean(signals, cells).select("record_id"), [(2,), (1001,), (1004,)]
    )
    outcomes_df = cleaning.outcomes(signals, cells).select(
        "record_id", "outcome", "n_rows"
    )
    expected = {
        "kept": [2, 1001, 1004],
        "invalid": [1],
        "duplicate": [4, 1001],
        "unlocated": [3],
        "drift": [1002],
        "ping_pong": [1003],
    }
    assert_same_table(
        outcomes_df,
        [
            (record_id, outcome, 1)
            for outcome, ids in expected.items()
            for record_id in ids
        ],
    )


def test_visits_end_on_cell_change_or_long_gap(check):
    cases = {
        "A@0 A@60 A@121": "A@0-60x2 A@121-121x1",
        "A@0 A@5 B@10 A@15": "A@0-5x2 B@10-10x1 A@15-15x1",
        "A@7": "A@7-7x1",
    }
    check(segmentation.visits, visit, "start_ts", cases)


@pytest.mark.parametrize(
    "operator",
    [
        segmentation.detect_stays,
        lambda points: segmentation.stays(segmentation.visits(points)),
    ],
    ids=["in one scan", "from visits"],
)
def test_stays_require_twenty_minutes_and_can_span_midnight(check, operator):
    cases = {
        "A@0 A@19.999": "",
        "A@0 A@20": "A@0-20x2",
        "A@1430 A@1460": "A@1430-1460x2",
        " ".join(f"A@{m}" for m in range(21)): "A@0-20x21",
        "A@0 A@20 B@21 A@22 A@42": "A@0-20x2 A@22-42x2",
    }
    check(operator, visit, "start_ts", cases)


def test_trips_link_stays_in_different_cells_within_four_hours(check):
    cases = {
        "A@0 A@20 C@100 B@260 B@280": "A>B",
        "A@0 A@20 B@261 B@281": "",
        "A@0 A@20 B@25 A@30 A@50 C@60 C@80": "A>C",
    }
    check(
        lambda points: segmentation.trips(segmentation.detect_stays(points)),
        lambda trip: f"{CELL_NAMES[trip.origin_cell]}>{CELL_NAMES[trip.dest_cell]}",
        "depart_ts",
        cases,
    )


def test_anchors_are_classified_by_stay_start_hour(check):
    cases = {
        "B@0 B@20 A@30 A@50": "home:A",
        "B@0 B@20 A@30 A@50 B@60 B@80": "home:B",
        "A@419 A@439 C@540 C@560": "home:A work:C",
        "A@420 A@440 C@1020 C@1040": "",
        "A@7800 A@7820": "",
    }
    check(
        lambda points: anchors.anchors(segmentation.detect_stays(points)),
        lambda anchor: f"{anchor.kind}:{CELL_NAMES[anchor.cell_id]}",
        "kind",
        cases,
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="min_dwell_s"):
        Thresholds(min_dwell_s=0)
    with pytest.raises(ValueError, match="night"):
        AnchorHours(night=(7, 7))
