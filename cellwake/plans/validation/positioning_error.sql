-- uses: paired_fixes
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY error_m) AS position,
        count(*) OVER (PARTITION BY zone_id) AS n
    FROM paired_fixes
)
SELECT zone_id, count(*) AS n_points, count(DISTINCT user_id) AS n_users,
    avg(error_m) AS mean_error_m,
    min(error_m) FILTER (position * 100 >= n * 50) AS median_error_m,
    min(error_m) FILTER (position * 100 >= n * 90) AS p90_error_m
FROM ranked
GROUP BY zone_id
