-- uses: timely_steps
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, from_zone, zone_id AS to_zone,
    count(*) AS n_crossings
FROM timely_steps
WHERE follows AND from_zone != zone_id
GROUP BY ALL
