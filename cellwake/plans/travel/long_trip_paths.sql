-- The positions, without standstills, of every trip of five kilometres or more.
-- uses: user_trips, clean_points
WITH moves AS (
    SELECT user_id, depart_ts, ts, [lon, lat] AS spot
    FROM user_trips JOIN clean_points USING (user_id)
    WHERE distance_m >= 5000 AND ts BETWEEN depart_ts AND arrive_ts
    QUALIFY spot IS DISTINCT FROM lag(spot) OVER (PARTITION BY user_id, depart_ts ORDER BY ts)
)
SELECT user_id, depart_ts, list(spot ORDER BY ts) AS path FROM moves GROUP BY ALL
