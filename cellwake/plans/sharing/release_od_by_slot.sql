-- uses: user_trips
SELECT date_trunc('hour', depart_ts) AS slot_start, origin_zone, dest_zone, count(*) AS n_trips,
    count(DISTINCT user_id) AS n_users
FROM user_trips
GROUP BY ALL
HAVING n_users >= 5
