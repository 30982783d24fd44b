-- uses: user_stays
WITH homes AS (
    SELECT user_id, date_trunc('week', start_ts)::DATE AS week_start, zone_id
    FROM user_stays
    WHERE hour(start_ts) NOT BETWEEN 7 AND 19
    GROUP BY user_id, week_start, cell_id, zone_id
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY count(*) DESC, cell_id) = 1
)
SELECT b.week_start, a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS n_users
FROM homes a JOIN homes b ON a.user_id = b.user_id AND a.week_start + 7 = b.week_start
GROUP BY ALL
