-- The haversine distance between any two cells.
SELECT
    a.cell_id AS cell_a,
    b.cell_id AS cell_b,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )) AS metres
FROM cells a, cells b
