-- uses: clean_points
WITH gaps(max_gap_s) AS (VALUES (1800), (3600), (7200)),
dwells(min_dwell_s) AS (VALUES (600), (1200), (1800)),
marked AS (
    SELECT max_gap_s, user_id, ts, cell_id,
        lag(cell_id) OVER w != cell_id OR ts > lag(ts) OVER w + to_seconds(max_gap_s) AS opens
    FROM clean_points, gaps
    WINDOW w AS (PARTITION BY max_gap_s, user_id ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY max_gap_s, user_id ORDER BY ts) AS visit_no
    FROM marked
),
visits AS (
    SELECT max_gap_s, user_id, cell_id, min(ts) AS start_ts, max(ts) AS end_ts
    FROM numbered
    GROUP BY max_gap_s, user_id, visit_no, cell_id
),
stays AS (
    SELECT *,
        lead(cell_id) OVER w != cell_id AND lead(start_ts) OVER w <= end_ts + INTERVAL 14400 SECOND
            AS is_trip
    FROM visits, dwells
    WHERE end_ts >= start_ts + to_seconds(min_dwell_s)
    WINDOW w AS (PARTITION BY max_gap_s, min_dwell_s, user_id ORDER BY start_ts)
)
SELECT max_gap_s, min_dwell_s, count(user_id) AS n_stays, count(DISTINCT user_id) AS n_users,
    avg(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS mean_dwell_s,
    count(*) FILTER (is_trip) AS n_trips
FROM gaps CROSS JOIN dwells LEFT JOIN stays USING (max_gap_s, min_dwell_s)
GROUP BY ALL
