-- uses: timely_sightings
SELECT date_trunc('hour', ts) AS slot_start, zone_id, count(DISTINCT user_id) AS n_users
FROM timely_sightings
GROUP BY ALL
