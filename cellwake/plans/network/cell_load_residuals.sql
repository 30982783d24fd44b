-- Every cell's users in every hour of the study period, and their root's distance from the usual.
WITH loads AS (
    SELECT cell_id, date_trunc('hour', ts::TIMESTAMP) AS slot_start,
        count(DISTINCT user_id) AS counted
    FROM signals GROUP BY ALL
)
SELECT cell_id, slot_start, coalesce(counted, 0) AS n_users,
    sqrt(n_users) - avg(sqrt(n_users))
        OVER (PARTITION BY cell_id, hour(slot_start), isodow(slot_start) > 5) AS residual
FROM cells
CROSS JOIN range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-03-17', INTERVAL 1 HOUR) hours(slot_start)
LEFT JOIN loads USING (cell_id, slot_start)
