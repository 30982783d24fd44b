-- uses: user_anchors
WITH commuters AS (
    SELECT home_zone, work_zone, metres
    FROM user_anchors JOIN cell_distances ON cell_a = home_cell AND cell_b = work_cell
    WHERE home_cell != work_cell
),
living AS (
    SELECT home_zone AS zone_id, count(*) AS n, count(*) FILTER (home_zone = work_zone) AS n_local,
        avg(metres) AS mean_out_m
    FROM commuters
    GROUP BY ALL
),
working AS (
    SELECT work_zone AS zone_id, count(*) AS n, avg(metres) AS mean_in_m FROM commuters GROUP BY ALL
)
SELECT zone_id, coalesce(living.n, 0) AS n_living, coalesce(working.n, 0) AS n_working,
    coalesce(n_local, 0) AS n_both, n_working / living.n AS jobs_ratio,
    n_both / living.n AS self_containment, mean_out_m, mean_in_m
FROM living FULL JOIN working USING (zone_id)
