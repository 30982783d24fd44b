-- uses: cells_in_polygons
WITH found AS (
    SELECT cell_id, min(polygon_id) AS found_zone
    FROM cells_in_polygons
    WHERE layer = 'zone'
    GROUP BY cell_id
)
SELECT cell_id, zone_id AS listed_zone, found_zone,
    CASE
        WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
        WHEN found_zone IS NULL THEN 'outside'
        WHEN zone_id IS NULL THEN 'unlisted'
        WHEN zone_id != found_zone THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM cells LEFT JOIN found USING (cell_id)
