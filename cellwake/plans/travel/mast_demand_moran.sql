-- Departures per mast and hour of the day, their mean at the eight nearest masts, and Moran's I.
-- uses: user_trips, cell_distances
WITH masts AS (
    SELECT cell_id, min(cell_id) OVER (PARTITION BY lon, lat) AS mast_id
    FROM cells WHERE lon + lat IS NOT NULL
),
demand AS (
    SELECT mast_id, hour_of_day::INT AS hour_of_day, count(user_id) AS n_trips
    FROM masts CROSS JOIN range(24) hours(hour_of_day)
    LEFT JOIN user_trips ON origin_cell = cell_id AND hour(depart_ts::TIMESTAMP) = hour_of_day
    GROUP BY ALL
),
neighbours AS (
    SELECT cell_a, cell_b FROM cell_distances
    WHERE cell_a != cell_b
        AND cell_a IN (SELECT mast_id FROM masts) AND cell_b IN (SELECT mast_id FROM masts)
    QUALIFY row_number() OVER (PARTITION BY cell_a ORDER BY metres, cell_b) <= 8
),
around AS (
    SELECT cell_a AS mast_id, hour_of_day, avg(n_trips) AS neighbour_mean
    FROM neighbours JOIN demand ON mast_id = cell_b GROUP BY ALL
)
SELECT mast_id, hour_of_day, n_trips, neighbour_mean,
    (n_trips - avg(n_trips) OVER w) * (neighbour_mean - avg(n_trips) OVER w)
        / nullif(var_pop(n_trips) OVER w, 0) AS local_i
FROM demand LEFT JOIN around USING (mast_id, hour_of_day)
WINDOW w AS (PARTITION BY hour_of_day)
