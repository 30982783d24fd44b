"""Test trained models' output rows and, given enough data, their holdout accuracy."""

import numpy as np
import pandas as pd

from cellwake.models.stay_activity import ACTIVITIES
from cellwake.models.travel_mode import MODES
from tests.city import covers_queries
from tests.compare import haversine_m, to_named_tuples

HOLDOUT_START_TS = pd.Timestamp("2025-03-13")


def assert_same_rows(result, expected):
    """Assert that ``result`` and ``expected`` have the same rows in their common columns."""
    common_cols = [name for name in result if name in expected]
    actual_df, expected_df = (df[common_cols].fillna("") for df in (result, expected))
    assert sorted(to_named_tuples(actual_df)) == sorted(to_named_tuples(expected_df))


def assert_good_clusters(vectors, labels, max_inertia_ratio):
    """Check clustering quality and return each vector's distance to its cluster centroid."""
    k = min(5, len(np.unique(vectors, axis=0)))
    assert set(labels) == set(range(k))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(k)])
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(vectors)), labels]
    if len(vectors) >= 100:
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= max_inertia_ratio * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )
    return np.sqrt(assigned_sq_distances)


@covers_queries("next_place_model")
def test_next_place_beats_most_frequent_destination_baseline(city, result):
    trips = city.sql("FROM user_trips")
    assert_same_rows(result, trips[trips.depart_ts >= HOLDOUT_START_TS])
    assert result.predicted_zone.isin(city.sql("FROM cells").zone_id.dropna()).all()
    if len(result) >= 1000:
        train_dests = (
            trips[trips.arrive_ts < HOLDOUT_START_TS].groupby("origin_zone").dest_zone
        )
        baseline_zones = result.origin_zone.map(
            train_dests.agg(lambda zones: zones.mode().min())
        )
        accuracy = (result.predicted_zone == result.dest_zone).mean()
        assert accuracy >= (baseline_zones == result.dest_zone).mean() + 0.10


@covers_queries("travel_mode_model")
def test_travel_mode_beats_majority_class_baseline(city, result):
    entries = city.sql(
        "SELECT DISTINCT entry_id, user_id, lower(trim(travel_mode)) AS travel_mode,"
        " start_ts::TIMESTAMP AS start_ts FROM travel_diaries WHERE end_ts > start_ts"
    )
    entries = entries[entries.travel_mode.isin(MODES)]
    assert_same_rows(result, entries[entries.start_ts >= HOLDOUT_START_TS])
    assert result.predicted_mode.isin(MODES).all()
    if len(result) >= 150:
        majority_class = entries[
            entries.start_ts < HOLDOUT_START_TS
        ].travel_mode.mode()[0]
        accuracy = (result.predicted_mode == result.travel_mode).mean()
        assert accuracy >= (result.travel_mode == majority_class).mean() + 0.10


@covers_queries("stay_activity_model")
def test_stay_activity_beats_majority_class_baseline(city, result):
    stays = city.sql(f"""
        SELECT s.user_id, s.start_ts, cell_id, lower(trim(activity)) AS activity,
            abs(epoch_us(d.end_ts) - epoch_us(s.start_ts)) AS gap
        FROM user_stays s LEFT JOIN travel_diaries d
            ON d.user_id = s.user_id AND lower(trim(activity)) IN {ACTIVITIES}
            AND abs(epoch_us(d.end_ts) - epoch_us(s.start_ts)) <= 900e6
        QUALIFY row_number() OVER (PARTITION BY s.user_id, s.start_ts ORDER BY gap, entry_id) = 1
        """)
    assert_same_rows(result, stays[stays.start_ts >= HOLDOUT_START_TS])
    assert result.predicted_activity.isin(ACTIVITIES).all()
    labelled = result.dropna()
    if len(labelled) >= 100:
        majority_class = stays[stays.start_ts < HOLDOUT_START_TS].activity.mode()[0]
        accuracy = (labelled.predicted_activity == labelled.activity).mean()
        assert accuracy >= (labelled.activity == majority_class).mean() + 0.20


@covers_queries("machine_device_model")
def test_machine_score_meets_holdout_auc_threshold(city, result):
    users = city.sql(
        "SELECT DISTINCT user_id, user_id % 5 = 0 AS held_out, lower(trim(device_class)) AS label,"
        " if(label IN ('handset', 'machine'), label, NULL) AS device_class"
        " FROM signals LEFT JOIN subscribers USING (user_id) WHERE user_id IS NOT NULL"
    )
    assert_same_rows(result, users)
    assert result.machine_score.between(0, 1).all()
    machine_scores, handset_scores = (
        result[
            result.held_out & (result.device_class == label)
        ].machine_score.to_numpy()
        for label in ("machine", "handset")
    )
    if len(machine_scores) and len(handset_scores) >= 10:
        assert (np.sign(machine_scores[:, None] - handset_scores).mean() + 1) / 2 >= 0.8


@covers_queries("land_use_clusters")
def test_land_use_clusters_are_compact(city, query, result):
    counts = city.sql(
        "SELECT cell_id, hour(ts) + if(isodow(ts) > 5, 24, 0) AS bin,"
        " count(DISTINCT (user_id, ts::DATE)) AS n FROM clean_points GROUP BY ALL"
    )
    counts = counts.pivot(index="cell_id", columns="bin", values="n").fillna(0)
    totals = counts.sum(axis=1)
    assert (
        dict(zip(result.cell_id, result.n_user_hours))
        == totals[totals >= 100].to_dict()
    )
    if result.empty:
        return
    profiles = counts.div(totals, axis=0).loc[result.cell_id].to_numpy()
    distances = assert_good_clusters(profiles, result.cluster_no.to_numpy(), 0.6)
    np.testing.assert_allclose(result.distance, distances, atol=1e-12)
    assert pd.read_parquet(city.output(query)).n_cells.sum() == len(result)


@covers_queries("mobility_segments")
def test_mobility_segments_are_compact(city, query, result):
    expected = city.sql("""
        WITH travel AS (
            SELECT user_id, count(*) AS n, avg(distance_m) AS m FROM user_trips GROUP BY 1
        )
        SELECT user_id, count(DISTINCT start_ts::DATE) AS n_days,
            count(DISTINCT cell_id) AS n_cells, coalesce(max(n), 0) / n_days AS trips_per_day,
            coalesce(max(m), 0) / 1000 AS mean_trip_km
        FROM user_stays LEFT JOIN travel USING (user_id) GROUP BY 1 ORDER BY 1
        """).set_index("user_id")
    result = result.set_index("user_id").sort_index()
    pd.testing.assert_frame_equal(result.drop(columns="segment_no"), expected)
    if result.empty:
        return
    log_features = np.log1p(expected)
    z_scores = (
        ((log_features - log_features.mean()) / log_features.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    assert_good_clusters(z_scores, result.segment_no.to_numpy(), 0.4)
    assert pd.read_parquet(city.output(query)).n_users.sum() == len(result)


@covers_queries("presence_forecast")
def test_forecast_beats_zone_mean_baseline(city, result):
    series = city.sql("SELECT slot_start, zone_id, n_users FROM presence_anomalies")
    assert_same_rows(result, series[series.slot_start >= HOLDOUT_START_TS])
    assert result.forecast_users.between(0, np.inf, inclusive="left").all()
    if city.sql("FROM clean_points").user_id.nunique() >= 100:
        baseline = result.zone_id.map(
            series[series.slot_start < HOLDOUT_START_TS]
            .groupby("zone_id")
            .n_users.mean()
        )
        mae = (result.forecast_users - result.n_users).abs().mean()
        assert mae <= 0.75 * (baseline - result.n_users).abs().mean()


@covers_queries("map_match_trips")
def test_matched_links_form_connected_paths_within_trip_time_range(city, result):
    trips = city.sql("FROM user_trips")
    links = city.sql("FROM road_links WHERE length_m > 0 AND speed_kmh > 0")
    matched = (
        result.merge(trips).merge(links).sort_values(["user_id", "depart_ts", "seq_no"])
    )
    unmatched = result[result.status != "matched"]
    assert (
        len(matched) + len(unmatched) == len(result) and (unmatched.seq_no == 0).all()
    )
    assert (
        unmatched.loc[:, "link_id":"exit_ts"].isna().all(axis=None)
        and not unmatched.is_timed.any()
    )
    assert (matched.is_timed == (matched.enter_ts < matched.exit_ts)).all()
    assert 2 * matched.is_timed.sum() >= len(matched)
    assert result.groupby(["user_id", "depart_ts"]).ngroups == len(trips)
    assert matched.eval("depart_ts <= enter_ts <= exit_ts <= arrive_ts").all()
    by_trip = matched.groupby(["user_id", "depart_ts"])
    assert (matched.seq_no == by_trip.cumcount() + 1).all()
    assert by_trip.ngroups >= 0.9 * trips.distance_m.between(2000, 50_000).sum()
    has_prev_link = matched.seq_no > 1
    assert (by_trip.exit_ts.shift() <= matched.enter_ts)[has_prev_link].all()
    assert (by_trip.to_node.shift() == matched.from_node)[has_prev_link].all()


@covers_queries("map_match_trips")
def test_matched_routes_are_closer_to_gps_fixes_than_cell_and_straight_line_baselines(
    city, result
):
    fixes = city.sql("""
        SELECT DISTINCT fix_id, user_id, depart_ts, f.lon, f.lat,
            a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b
        FROM user_trips JOIN gps_fixes f USING (user_id)
        JOIN cells a ON a.cell_id = origin_cell JOIN cells b ON b.cell_id = dest_cell
        WHERE ts BETWEEN depart_ts AND arrive_ts AND accuracy_m <= 100 AND f.lon * f.lat != 0
            AND distance_m > 3000
        """)
    links = city.sql(
        "SELECT link_id, a.lon AS lon_a, a.lat AS lat_a, b.lon AS lon_b, b.lat AS lat_b"
        " FROM road_links JOIN road_nodes a ON a.node_id = from_node"
        " JOIN road_nodes b ON b.node_id = to_node"
    )
    observed_cells = city.sql(
        "SELECT user_id, depart_ts, lon AS lon_a, lat AS lat_a, lon AS lon_b, lat AS lat_b"
        " FROM clean_points JOIN user_trips USING (user_id)"
        " WHERE ts BETWEEN depart_ts AND arrive_ts"
    )

    def min_distance_per_fix(segments):
        samples = (
            np.linspace(segments[f"{x}_a"], segments[f"{x}_b"], 50)
            for x in ("lon", "lat")
        )
        distances_m = haversine_m(
            segments.lon.to_numpy(), segments.lat.to_numpy(), *samples
        ).min(axis=0)
        return pd.Series(distances_m).groupby(segments.fix_id).min()

    positions = fixes[["fix_id", "user_id", "depart_ts", "lon", "lat"]]
    route_distances = min_distance_per_fix(positions.merge(result).merge(links))
    if len(route_distances) >= 100:
        assert route_distances.median() < 500
        assert route_distances.mean() < min_distance_per_fix(fixes).mean()
        assert (
            route_distances.mean()
            < min_distance_per_fix(positions.merge(observed_cells)).mean()
        )


@covers_queries("map_match_trips")
def test_matched_routes_meet_recall_threshold_on_logged_links(city, query, result):
    logged = city.sql(
        "SELECT DISTINCT user_id, depart_ts, link_id FROM driven_links"
        " JOIN user_trips USING (user_id) JOIN road_links USING (link_id)"
        " WHERE enter_ts BETWEEN depart_ts AND arrive_ts"
    )
    recalled = logged.merge(result.dropna()[list(logged)].drop_duplicates())
    # Logs are snapped to a coarse map: the fastest route between a log's endpoints has 40% recall.
    assert len(recalled) >= 0.45 * len(logged)
    (metrics,) = to_named_tuples(pd.read_parquet(city.output(query)))
    assert metrics.n_shared == len(recalled) and metrics.n_logged >= len(logged)


@covers_queries("road_speeds")
def test_road_speeds_count_all_traversals_and_beat_constant_baseline_on_holdout(
    city, result
):
    n_timed = city.table("map_match_trips").to_pandas().is_timed.sum()
    assert result.eval("n_passes + n_other_modes + n_too_fast").sum() == n_timed
    assert (n_timed > 0) == (len(city.sql("FROM user_trips")) > 0)
    assert not result.duplicated(["link_id", "slot_start"]).any()
    assert (result.speed_kmh.isna() == (result.n_passes == 0)).all()
    measured = result.dropna().merge(
        city.sql("SELECT link_id, speed_kmh AS top FROM road_links")
    )
    assert measured.eval("speed_kmh > 0 and 0 < n_users <= n_passes").all()
    np.testing.assert_allclose(
        measured.congestion * measured.speed_kmh, measured.top.astype(float)
    )
    holdout = city.sql("""
        SELECT DISTINCT pass_id, link_id, 3.6 * length_m / epoch(exit_ts - enter_ts) AS kmh,
            time_bucket(INTERVAL 15 MINUTE, enter_ts::TIMESTAMP) AS slot_start
        FROM driven_links JOIN road_links USING (link_id)
        WHERE user_id % 2 = 0 AND length_m > 0 AND exit_ts > enter_ts
        """)
    if len(holdout) >= 1000:
        joined = holdout.merge(measured)
        assert len(joined) >= 0.25 * len(holdout)
        predictions = joined.speed_kmh, joined.kmh.median()
        mae, baseline_mae = ((joined.kmh - kmh).abs().mean() for kmh in predictions)
        assert mae <= (0.9 if len(holdout) >= 10_000 else 0.95) * baseline_mae


@covers_queries("fill_trajectory_gaps")
def test_gap_filling_beats_nearest_observation_baseline(city, result):
    expected = city.sql("""
        WITH seen AS (
            SELECT user_id, date_trunc('hour', ts::TIMESTAMP) AS slot_start, zone_id
            FROM clean_points GROUP BY 1, 2, 3
            QUALIFY row_number()
                OVER (PARTITION BY user_id, slot_start ORDER BY -count(*), zone_id) = 1
        ),
        hours AS (
            SELECT DISTINCT user_id, slot_start::DATE + to_hours(h) AS slot_start,
                h BETWEEN 8 AND 19 AND (day(slot_start) - user_id % 5) % 5 = 0 AS held_out
            FROM seen, range(24) t(h)
        )
        SELECT hours.*, zone_id::DOUBLE AS observed_zone
        FROM hours LEFT JOIN seen USING (user_id, slot_start)
        """)
    assert_same_rows(result, expected)
    assert result.filled_zone.isin(city.sql("FROM cells").zone_id.dropna()).all()
    observed = result.dropna().sort_values("slot_start")
    train = observed[~observed.held_out]
    holdout = observed[observed.held_out]
    assert (train.filled_zone == train.observed_zone).all()
    if len(holdout) >= 1000:
        nearest = pd.merge_asof(
            holdout, train, on="slot_start", by="user_id", direction="nearest"
        )
        baseline_accuracy = (nearest.observed_zone_x == nearest.observed_zone_y).mean()
        assert (
            holdout.filled_zone == holdout.observed_zone
        ).mean() >= baseline_accuracy + 0.10


@covers_queries("modal_split_by_zone")
def test_modal_split_covers_all_trips_and_beats_baselines_on_diary_labels(city, result):
    expected = city.sql(f"""
        WITH checked AS (
            SELECT t.user_id, depart_ts, arg_min(lower(trim(travel_mode)), entry_id) AS reported
            FROM user_trips t JOIN travel_diaries USING (user_id)
            WHERE start_ts >= '{HOLDOUT_START_TS}' AND end_ts > start_ts AND lower(trim(travel_mode)) IN {MODES}
                AND 2 * (least(arrive_ts, end_ts) - greatest(depart_ts, start_ts))
                    >= greatest(arrive_ts - depart_ts, end_ts - start_ts)
            GROUP BY 1, 2
        )
        SELECT origin_zone, dest_zone, travel_mode, count(*) AS pair_trips,
            count(*) FILTER (reported = travel_mode) AS n_reported
        FROM user_trips LEFT JOIN checked USING (user_id, depart_ts),
            unnest({list(MODES)}) m(travel_mode)
        GROUP BY ALL
        """)
    assert_same_rows(result, expected)
    np.testing.assert_allclose(
        result.groupby(["origin_zone", "dest_zone"]).share.sum(), 1
    )
    by_mode = result.groupby("travel_mode")[["n_trips", "n_reported"]].sum()
    if (n_labelled := result.n_reported.sum()) >= 100:
        assert result.n_agreed.sum() >= by_mode.n_reported.max() + 0.2 * n_labelled
        global_share_baseline = (
            by_mode.n_reported @ by_mode.n_trips / by_mode.n_trips.sum()
        )
        assert (
            result.n_reported @ result.share
            >= global_share_baseline + 0.05 * n_labelled
        )
