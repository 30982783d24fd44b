-- The cells inside or on each zone's boundary and each venue's outline, by counting crossings.
WITH rings AS (
    SELECT 'zone' AS layer, zone_id AS polygon_id, boundary AS ring FROM zones
    UNION ALL
    SELECT 'venue', venue_id, outline FROM venues
),
edges AS (
    SELECT layer, polygon_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
)
SELECT layer, polygon_id, cell_id
FROM edges JOIN cells ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
GROUP BY ALL
HAVING count(*) FILTER (
        (a.lat > lat) != (b.lat > lat)
        AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    ) % 2 = 1
    OR bool_or(
        lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
        AND (b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
    )
