-- uses: timely_steps
WITH numbered AS (
    SELECT *,
        count(*) FILTER (NOT follows OR from_cell != cell_id)
            OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM timely_steps
)
SELECT user_id, cell_id, lon, lat, zone_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_records
FROM numbered
GROUP BY user_id, visit_no, cell_id, lon, lat, zone_id
HAVING end_ts >= start_ts + INTERVAL 1200 SECOND
