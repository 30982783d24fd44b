-- uses: records
SELECT record_id, user_id, ts, cell_id, event_type, received_ts
FROM records
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY record_id) = 1
