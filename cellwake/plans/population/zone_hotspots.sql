-- uses: zone_presence
SELECT slot_start,
    (row_number() OVER (PARTITION BY slot_start ORDER BY n_users DESC, zone_id))::INT AS rank_no,
    zone_id, n_users
FROM zone_presence
QUALIFY rank_no <= 5
