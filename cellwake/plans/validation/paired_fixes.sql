-- uses: clean_points
SELECT zone_id, cell_id, user_id, p.lon, p.lat, f.lon AS fix_lon, f.lat AS fix_lat,
    abs(epoch_us(p.ts) - epoch_us(f.ts)) AS gap,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(f.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - p.lon) / 2), 2)
    )) AS error_m
FROM clean_points p JOIN gps_fixes f USING (user_id)
WHERE gap <= 120000000 AND accuracy_m <= 100 AND f.lon IS NOT NULL AND f.lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY gap, fix_id) = 1
