-- uses: records, cell_registry_history
SELECT DISTINCT record_id, user_id, ts, r.cell_id, version_no, lon, lat, zone_id,
    CASE
        WHEN r.cell_id NOT IN (SELECT cell_id FROM cell_registry_history) THEN 'unknown'
        WHEN version_no IS NULL THEN 'out_of_service'
        WHEN lon IS NULL OR lat IS NULL OR zone_id IS NULL THEN 'incomplete'
        ELSE 'located'
    END AS status
FROM records r
LEFT JOIN cell_registry_history v
    ON v.cell_id = r.cell_id AND coalesce(valid_from <= ts, true) AND coalesce(ts < valid_to, true)
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND r.cell_id IS NOT NULL
