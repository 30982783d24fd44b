-- The runs of a user's points in one cell without a gap above an hour.
-- uses: clean_points
WITH marked AS (
    SELECT *, lag(cell_id) OVER w != cell_id OR ts > lag(ts) OVER w + INTERVAL 3600 SECOND AS opens
    FROM clean_points
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM marked
)
SELECT user_id, cell_id, lon, lat, zone_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_records
FROM numbered
GROUP BY user_id, visit_no, cell_id, lon, lat, zone_id
