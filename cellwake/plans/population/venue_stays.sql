-- One row per stay and venue that it lies in.
-- uses: user_stays, cells_in_polygons
SELECT polygon_id AS venue_id, user_stays.*
FROM user_stays JOIN cells_in_polygons USING (cell_id)
WHERE layer = 'venue'
