-- Every raw row with the first cleaning rule that drops it, or 'kept'.
-- uses: records, cell_distances
WITH screened AS (
    SELECT *,
        CASE
            WHEN user_id IS NULL OR ts IS NULL OR cell_id IS NULL THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY user_id, ts, cell_id IS NULL ORDER BY record_id)
                > 1 THEN 'duplicate'
            WHEN lon IS NULL OR lat IS NULL OR zone_id IS NULL THEN 'unlocated'
        END AS outcome
    FROM records LEFT JOIN cells USING (cell_id)
),
legs AS (
    SELECT record_id, user_id, ts, lag(cell_id) OVER w AS cell_a, cell_id AS cell_b,
        (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS seconds
    FROM screened
    WHERE outcome IS NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
drift AS (
    SELECT record_id
    FROM legs LEFT JOIN cell_distances USING (cell_a, cell_b)
    QUALIFY metres / seconds * 3.6 > 300
        AND lead(metres / seconds * 3.6) OVER (PARTITION BY user_id ORDER BY ts) > 300
),
ping_pong AS (
    SELECT record_id
    FROM screened ANTI JOIN drift USING (record_id)
    WHERE outcome IS NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY lag(cell_id) OVER w = lead(cell_id) OVER w AND lag(cell_id) OVER w != cell_id
        AND lead(ts) OVER w <= lag(ts) OVER w + INTERVAL 600 SECOND
)
SELECT * REPLACE (
    CASE
        WHEN outcome IS NOT NULL THEN outcome
        WHEN record_id IN (FROM drift) THEN 'drift'
        WHEN record_id IN (FROM ping_pong) THEN 'ping_pong'
        ELSE 'kept'
    END AS outcome
)
FROM screened
