-- uses: user_stays, user_anchors
WITH absences AS (
    SELECT user_id, work_cell, end_ts AS leave_ts,
        lead(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS return_ts
    FROM user_stays JOIN user_anchors USING (user_id)
    WHERE cell_id = home_cell
),
arrivals AS (
    SELECT *, lag(cell_id) OVER (PARTITION BY user_id ORDER BY start_ts) AS came_from
    FROM user_stays
)
SELECT user_id, leave_ts, return_ts, count(*) - 1 AS n_stops,
    first(cell_id ORDER BY end_ts - start_ts DESC, start_ts) FILTER (start_ts < return_ts)
        AS main_cell,
    sum(metres) AS distance_m,
    count(*) FILTER (start_ts < return_ts AND cell_id = work_cell) > 0 AS has_work
FROM absences
JOIN arrivals USING (user_id)
JOIN cell_distances ON cell_a = came_from AND cell_b = cell_id
WHERE start_ts > leave_ts AND start_ts <= return_ts
GROUP BY user_id, leave_ts, return_ts
HAVING n_stops > 0
