-- uses: record_outcomes
SELECT record_id, user_id, ts, cell_id, event_type, lon, lat, zone_id
FROM record_outcomes
WHERE outcome = 'kept'
