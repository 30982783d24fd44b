-- uses: sightings
SELECT user_id, record_id, ts, cell_id, lon, lat, zone_id
FROM sightings
WHERE ts <= received_ts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, record_id) = 1
