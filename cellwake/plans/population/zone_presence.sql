-- uses: clean_points
SELECT date_trunc('hour', ts) AS slot_start, zone_id, count(DISTINCT user_id) AS n_users
FROM clean_points
GROUP BY ALL
