-- uses: sightings
WITH times AS (
    SELECT user_id, ts,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts))) / 1e6 AS gap_s,
        ts::DATE - (dense_rank() OVER (PARTITION BY user_id ORDER BY ts::DATE))::INT AS streak
    FROM (SELECT DISTINCT user_id, ts FROM sightings)
),
streaks AS (
    SELECT user_id, streak, count(DISTINCT ts::DATE) AS streak_days FROM times GROUP BY ALL
)
SELECT user_id, count(*) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT ts::DATE) AS n_days, count(DISTINCT date_trunc('hour', ts)) AS n_hours,
    max(streak_days) AS longest_streak_days, median(gap_s) AS median_gap_s, max(gap_s) AS max_gap_s
FROM times JOIN streaks USING (user_id, streak)
GROUP BY user_id
