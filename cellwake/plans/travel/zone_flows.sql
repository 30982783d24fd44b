-- uses: user_trips
WITH crossing AS (SELECT * FROM user_trips WHERE origin_zone != dest_zone),
ends AS (
    SELECT depart_ts AS ts, origin_zone AS zone_id, false AS arrives FROM crossing
    UNION ALL
    SELECT arrive_ts, dest_zone, true FROM crossing
)
SELECT date_trunc('hour', ts) AS slot_start, zone_id, count(*) FILTER (arrives) AS n_arrivals,
    count(*) FILTER (NOT arrives) AS n_departures, n_arrivals - n_departures AS net_flow
FROM ends
GROUP BY slot_start, zone_id
