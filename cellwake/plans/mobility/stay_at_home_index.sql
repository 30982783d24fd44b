-- uses: daily_mobility
SELECT home_zone, day, count(*) AS n_users,
    count(*) FILTER (max_from_home_m <= 1000) AS n_near_home,
    sum(home_s) / nullif(sum(stay_s), 0) AS home_time_share, avg(distance_m) AS mean_distance_m
FROM daily_mobility JOIN user_anchors USING (user_id)
WHERE home_zone IS NOT NULL
GROUP BY ALL
