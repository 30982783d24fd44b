-- uses: user_trips
SELECT origin_zone, dest_zone, count(*) AS n_trips, count(DISTINCT user_id) AS n_users
FROM user_trips
GROUP BY ALL
