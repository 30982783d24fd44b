-- uses: records
WITH timed AS (
    SELECT * FROM records SEMI JOIN cells USING (cell_id)
    WHERE received_ts BETWEEN ts AND ts + INTERVAL 7 DAY
),
silences AS (
    SELECT cell_id, lag(ts) OVER (PARTITION BY cell_id ORDER BY ts) AS silent_from,
        ts AS silent_until
    FROM timed
    QUALIFY silent_until >= silent_from + INTERVAL 3 HOUR
)
SELECT cell_id, silent_from, silent_until, count(DISTINCT user_id) AS users_day_before
FROM silences JOIN timed USING (cell_id)
WHERE ts + INTERVAL 24 HOUR > silent_from AND ts + INTERVAL 24 HOUR < silent_until
GROUP BY ALL
HAVING users_day_before >= 3
