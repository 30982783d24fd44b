-- The valid, located records, with their repeats and radio noise.
-- uses: records
SELECT *
FROM records JOIN cells USING (cell_id)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND lon IS NOT NULL AND lat IS NOT NULL AND zone_id IS NOT NULL
