-- uses: user_visits
WITH shares AS (
    SELECT user_id, count(*) AS n, n / sum(n) OVER (PARTITION BY user_id) AS share
    FROM user_visits
    GROUP BY user_id, cell_id
)
SELECT user_id, sum(n)::BIGINT AS n_visits, count(*) AS n_cells,
    sum(share * log2(1 / share)) AS entropy_bits
FROM shares
GROUP BY user_id
