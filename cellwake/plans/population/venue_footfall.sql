-- uses: venue_stays
WITH dated AS (
    SELECT *, start_ts::DATE AS day, min(day) OVER (PARTITION BY venue_id, user_id) AS first_day
    FROM venue_stays
)
SELECT venue_id, day, count(*) AS n_stays, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (day = first_day) AS n_new_users,
    avg(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS mean_dwell_s
FROM dated
GROUP BY ALL
