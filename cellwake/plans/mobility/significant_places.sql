-- uses: user_stays
WITH RECURSIVE own AS (SELECT DISTINCT user_id, cell_id FROM user_stays),
links AS (
    SELECT user_id, cell_a, cell_b
    FROM own a
    JOIN own b USING (user_id)
    JOIN cell_distances ON cell_a = a.cell_id AND cell_b = b.cell_id
    WHERE metres <= 1000
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.user_id, r.cell_a, l.cell_b
    FROM reach r JOIN links l ON l.user_id = r.user_id AND l.cell_a = r.cell_b
),
placed AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) AS micros
    FROM user_stays
    JOIN (SELECT user_id, cell_a AS cell_id, min(cell_b) AS place_id FROM reach GROUP BY ALL)
        USING (user_id, cell_id)
)
SELECT user_id, place_id, count(DISTINCT cell_id) AS n_cells, count(*) AS n_stays,
    sum(micros) / 1e6 AS dwell_s,
    weighted_avg(lon, micros) AS lon, weighted_avg(lat, micros) AS lat,
    (row_number() OVER (PARTITION BY user_id ORDER BY dwell_s DESC, place_id))::INT AS rank_no
FROM placed
GROUP BY user_id, place_id
