-- uses: clean_points, user_weights
WITH placed AS (
    SELECT user_id, date_trunc('hour', ts) + to_hours(ahead) AS at_ts,
        arg_max(zone_id, ts) AS zone_id
    FROM clean_points, range(7) t(ahead)
    WHERE at_ts BETWEEN ts AND ts + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT at_ts, zone_id, count(*) AS n_users, count(*) FILTER (home_zone = zone_id) AS n_at_home,
    sum(coalesce(weight, 0)) AS est_population
FROM placed LEFT JOIN user_weights USING (user_id)
GROUP BY ALL
