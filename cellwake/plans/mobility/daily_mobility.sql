-- uses: stay_days, user_trips, user_anchors
WITH parts AS (
    SELECT *,
        epoch_us(least(end_ts, day + INTERVAL 1 DAY)) - epoch_us(greatest(start_ts, day)) AS micros
    FROM stay_days
    LEFT JOIN user_anchors USING (user_id)
    LEFT JOIN cell_distances ON cell_a = home_cell AND cell_b = cell_id
),
days AS (
    SELECT user_id, day, count(DISTINCT cell_id) AS n_cells, sum(micros) / 1e6 AS stay_s,
        sum(micros * (cell_id = home_cell)::INT) / 1e6 AS home_s, max(metres) AS max_from_home_m
    FROM parts
    GROUP BY ALL
),
travel AS (
    SELECT user_id, depart_ts::DATE AS day, count(*) AS n, sum(distance_m) AS metres
    FROM user_trips
    GROUP BY ALL
)
SELECT days.*, coalesce(n, 0) AS n_trips, coalesce(metres, 0) AS distance_m
FROM days LEFT JOIN travel USING (user_id, day)
