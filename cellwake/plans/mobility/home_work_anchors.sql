-- uses: user_stays
WITH votes AS (
    SELECT user_id,
        CASE
            WHEN hour(start_ts) NOT BETWEEN 7 AND 19 THEN 'home'
            WHEN hour(start_ts) BETWEEN 9 AND 16 AND isodow(start_ts) <= 5 THEN 'work'
        END AS kind,
        cell_id, zone_id, count(*) AS n_stays
    FROM user_stays
    GROUP BY ALL
)
SELECT * FROM votes
WHERE kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, kind ORDER BY n_stays DESC, cell_id) = 1
