-- One timely sighting per user and time, with the one before it if that is within an hour.
-- uses: timely_sightings
WITH points AS (
    SELECT * FROM timely_sightings
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY record_id) = 1
)
SELECT *, ts <= lag(ts) OVER w + INTERVAL 3600 SECOND AS follows,
    lag(cell_id) OVER w AS from_cell, lag(zone_id) OVER w AS from_zone
FROM points
WINDOW w AS (PARTITION BY user_id ORDER BY ts)
