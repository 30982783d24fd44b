-- uses: zone_presence
WITH series AS (
    SELECT slot_start, zone_id, coalesce(n_users, 0) AS n_users,
        (zone_id, hour(slot_start), isodow(slot_start) <= 5) AS peers
    FROM zones
    CROSS JOIN range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-03-17', INTERVAL 1 HOUR) t(slot_start)
    LEFT JOIN zone_presence USING (slot_start, zone_id)
),
centred AS (SELECT *, median(n_users) OVER (PARTITION BY peers) AS usual_users FROM series)
SELECT slot_start, zone_id, n_users, usual_users,
    (n_users - usual_users)
        / greatest(median(abs(n_users - usual_users)) OVER (PARTITION BY peers), 1) AS score,
    abs(score) >= 5 AS is_anomaly
FROM centred
