-- One row per user who has a home or a workplace.
-- uses: home_work_anchors
SELECT user_id,
    max(cell_id) FILTER (kind = 'home') AS home_cell,
    max(zone_id) FILTER (kind = 'home') AS home_zone,
    max(cell_id) FILTER (kind = 'work') AS work_cell,
    max(zone_id) FILTER (kind = 'work') AS work_zone
FROM home_work_anchors
GROUP BY user_id
