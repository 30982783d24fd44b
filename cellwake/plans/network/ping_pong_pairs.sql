-- uses: record_outcomes
WITH steady AS (
    SELECT *, lag(cell_id) OVER (PARTITION BY user_id ORDER BY ts) AS serving_cell
    FROM record_outcomes
    WHERE outcome IN ('kept', 'ping_pong')
)
SELECT serving_cell, cell_id AS other_cell, count(*) AS n_bounces,
    count(DISTINCT user_id) AS n_users
FROM steady
WHERE outcome = 'ping_pong'
GROUP BY ALL
