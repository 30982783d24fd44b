-- Looks ten squares to each side, which is enough away from the poles and the date line.
-- uses: clean_points
WITH loads AS (
    SELECT cell_id, hour(ts)::INT AS hour_of_day, count(DISTINCT (user_id, ts::DATE)) AS n
    FROM clean_points
    GROUP BY ALL
),
squares AS (
    SELECT cell_id, lon, lat,
        (floor(lon * 100) + dx)::INT AS grid_x, (grid_x + 0.5e0) / 100 AS x,
        (floor(lat * 100) + dy)::INT AS grid_y, (grid_y + 0.5e0) / 100 AS y
    FROM cells, range(-10, 11) a(dx), range(-10, 11) b(dy)
),
weights AS (
    SELECT cell_id, grid_x, grid_y,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(y - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(x - lon) / 2), 2)
        )) AS metres,
        pow(1 - pow(metres / 1500, 2), 2) AS weight
    FROM squares
    WHERE metres < 1500
),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY cell_id) AS share FROM weights)
SELECT hour_of_day, grid_x, grid_y, sum(n * share) AS user_days
FROM loads JOIN shares USING (cell_id)
GROUP BY ALL
