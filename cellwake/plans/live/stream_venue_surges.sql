-- uses: timely_sightings, cells_in_polygons
WITH crowds AS (
    SELECT polygon_id AS venue_id,
        time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * back) AS window_start,
        count(DISTINCT user_id) AS n_users
    FROM timely_sightings JOIN cells_in_polygons USING (cell_id), range(4) t(back)
    WHERE layer = 'venue'
    GROUP BY ALL
)
SELECT c.*, coalesce(b.n_users, 0) AS users_before,
    c.n_users >= 5 AND c.n_users >= 2 * users_before AS is_surge
FROM crowds c
LEFT JOIN crowds b ON b.venue_id = c.venue_id AND b.window_start = c.window_start - INTERVAL 1 HOUR
