WITH dated AS (
    SELECT DISTINCT record_id, cell_id, ts, user_id FROM signals
    WHERE ts IS NOT NULL AND cell_id IN (SELECT cell_id FROM cells)
),
windows AS (
    SELECT cell_id, ts::DATE AS day, count(*) OVER (PARTITION BY cell_id, ts::DATE) AS n_records,
        ts AS busy_from,
        count(*) OVER (
            PARTITION BY cell_id ORDER BY epoch_us(ts)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS busy_records
    FROM dated
),
busiest AS (
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY cell_id, day ORDER BY busy_records DESC, busy_from) = 1
)
SELECT busiest.*, count(DISTINCT user_id) AS busy_users
FROM busiest JOIN dated USING (cell_id)
WHERE ts >= busy_from AND ts < busy_from + INTERVAL 1 HOUR
GROUP BY ALL
