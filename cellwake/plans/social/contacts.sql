-- Every contact, once from each side.
-- uses: user_stays
SELECT a.user_id, b.user_id AS other_id, greatest(a.start_ts, b.start_ts)::DATE AS day
FROM user_stays a JOIN user_stays b USING (cell_id)
WHERE a.user_id != b.user_id
    AND least(a.end_ts, b.end_ts) >= greatest(a.start_ts, b.start_ts) + INTERVAL 900 SECOND
