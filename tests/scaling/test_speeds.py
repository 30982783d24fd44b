"""Link speed estimation shuffles link traversals once by trip and once by time slot."""

from cellwake.models import road_speed
from tests.build import at, table
from tests.compare import assert_same_table


def test_traversals_are_aggregated_in_one_shuffle_and_materialized_once(
    spark, plans, tmp_path
):
    rows = [
        (user, 7, at(minute), at(minute + 1)) for user in (1, 2) for minute in (0, 5)
    ]
    matched = table(
        spark, "user_id LONG, link_id LONG, enter_ts TIMESTAMP, exit_ts TIMESTAMP", rows
    ).selectExpr(
        "*", "timestamp_seconds(user_id) depart_ts", "true is_timed", "true is_sighted"
    )
    modes = matched.selectExpr(
        "user_id", "depart_ts", "'car' AS travel_mode"
    ).distinct()
    links = table(spark, "road_links", [(7, 0, 1, 500, 60)])
    driven_links = table(spark, "driven_links", [])
    speeds = road_speed.estimate_link_speeds(
        matched, modes, links, driven_links, str(tmp_path)
    )
    assert_same_table(speeds.select("n_passes", "n_users", "speed_kmh"), [(4, 2, 30.0)])
    assert [plan.count("- Exchange") for plan in plans if "n_too_fast" in plan] == [1]
