-- uses: merge_late_deliveries
WITH switches AS (
    SELECT cell_id, lag(cell_id) OVER w AS neighbour
    FROM merge_late_deliveries
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY neighbour != cell_id AND ts <= lag(ts) OVER w + INTERVAL 120 SECOND
),
neighbours AS (
    SELECT s.cell_id, neighbour, lon, lat,
        median(lon) OVER w AS est_lon, median(lat) OVER w AS est_lat
    FROM (SELECT * FROM switches UNION ALL SELECT neighbour, cell_id FROM switches) s
    JOIN cells ON cells.cell_id = neighbour AND lon IS NOT NULL AND lat IS NOT NULL
    WINDOW w AS (PARTITION BY s.cell_id)
),
estimates AS (
    SELECT cell_id, est_lon, est_lat, count(DISTINCT neighbour) AS n_neighbours,
        median(2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(est_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(est_lat)) * pow(sin(radians(est_lon - lon) / 2), 2)
        ))) AS spread_m
    FROM neighbours
    GROUP BY cell_id, est_lon, est_lat
),
seen AS (
    SELECT DISTINCT cell_id FROM signals
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL
)
SELECT cell_id, est_lon, est_lat, coalesce(n_neighbours, 0) AS n_neighbours, spread_m,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(est_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(est_lat)) * pow(sin(radians(est_lon - lon) / 2), 2)
    )) AS offset_m,
    CASE
        WHEN spread_m > 5000 THEN 'scattered'
        WHEN lon + lat IS NULL THEN 'unlocated'
        WHEN coalesce(n_neighbours, 0) < 5 THEN 'thin'
        WHEN offset_m > 5000 THEN 'misplaced'
        ELSE 'ok'
    END AS status
FROM seen LEFT JOIN estimates USING (cell_id) LEFT JOIN cells USING (cell_id)
