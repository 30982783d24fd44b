WITH timely AS (
    SELECT DISTINCT user_id, ts FROM signals WHERE received_ts BETWEEN ts AND ts + INTERVAL 2 HOUR
)
SELECT user_id, ts AS last_seen_ts, ts + INTERVAL 6 HOUR AS alarm_ts,
    lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS resumed_ts
FROM timely JOIN subscribers USING (user_id)
WHERE lower(trim(device_class, ' ')) = 'machine'
QUALIFY alarm_ts < coalesce(resumed_ts, (SELECT max(ts) FROM timely))
