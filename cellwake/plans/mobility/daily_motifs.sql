-- uses: stay_days
WITH stops AS (
    SELECT user_id, day, start_ts,
        min(start_ts) OVER (PARTITION BY user_id, day, cell_id) AS first_ts
    FROM stay_days
    QUALIFY cell_id IS DISTINCT FROM lag(cell_id) OVER (PARTITION BY user_id, day ORDER BY start_ts)
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id, day ORDER BY first_ts) AS place FROM stops
),
days AS (
    SELECT user_id, string_agg(place, '-' ORDER BY start_ts) AS motif, max(place)::INT AS n_places
    FROM numbered
    GROUP BY user_id, day
)
SELECT motif, n_places, count(*) AS n_user_days, count(DISTINCT user_id) AS n_users,
    count(*) / (SELECT count(*) FROM days) AS share
FROM days
GROUP BY motif, n_places
