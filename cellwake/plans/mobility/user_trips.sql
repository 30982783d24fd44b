-- uses: user_stays, cell_distances
WITH pairs AS (
    SELECT user_id, cell_id AS origin_cell, zone_id AS origin_zone,
        lead(cell_id) OVER w AS dest_cell, lead(zone_id) OVER w AS dest_zone,
        end_ts AS depart_ts, lead(start_ts) OVER w AS arrive_ts
    FROM user_stays
    WINDOW w AS (PARTITION BY user_id ORDER BY start_ts)
)
SELECT pairs.*, metres AS distance_m
FROM pairs JOIN cell_distances ON cell_a = origin_cell AND cell_b = dest_cell
WHERE origin_cell != dest_cell AND arrive_ts <= depart_ts + INTERVAL 14400 SECOND
