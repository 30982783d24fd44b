-- uses: user_trips
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_matches,
    count(DISTINCT least(a.depart_ts, b.depart_ts)::DATE) AS n_days
FROM user_trips a JOIN user_trips b USING (origin_cell, dest_cell)
WHERE a.user_id < b.user_id
    AND abs(epoch_us(a.depart_ts) - epoch_us(b.depart_ts)) <= 600000000
    AND abs(epoch_us(a.arrive_ts) - epoch_us(b.arrive_ts)) <= 600000000
GROUP BY ALL
HAVING n_days >= 3
