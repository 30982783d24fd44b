-- uses: paired_fixes
WITH bearings AS (
    SELECT cell_id, atan2(
        sin(radians(fix_lon - lon)) * cos(radians(fix_lat)),
        cos(radians(lat)) * sin(radians(fix_lat))
            - sin(radians(lat)) * cos(radians(fix_lat)) * cos(radians(fix_lon - lon))
    ) AS bearing
    FROM paired_fixes
    WHERE error_m BETWEEN 100 AND 5000
),
means AS (
    SELECT cell_id, count(*) AS n, avg(sin(bearing)) AS east, avg(cos(bearing)) AS north
    FROM bearings
    GROUP BY cell_id
)
SELECT cell_id, azimuth_deg, coalesce(n, 0) AS n_points,
    if(sqrt(east * east + north * north) >= 0.001, (degrees(atan2(east, north)) + 360) % 360, NULL)
        AS observed_deg,
    180 - abs(abs(observed_deg - azimuth_deg % 360) % 360 - 180) AS offset_deg,
    CASE
        WHEN azimuth_deg IS NULL OR beam_deg IS NULL OR beam_deg NOT BETWEEN 1 AND 359
            THEN 'undirected'
        WHEN n_points < 5 OR observed_deg IS NULL THEN 'thin'
        WHEN offset_deg > beam_deg / 2 THEN 'misdirected'
        ELSE 'ok'
    END AS status
FROM cell_antennas LEFT JOIN means USING (cell_id)
