-- uses: clean_points
WITH nights AS (
    SELECT zone_id, count(DISTINCT (user_id, ts::DATE)) AS night_users
    FROM clean_points
    WHERE hour(ts) NOT BETWEEN 7 AND 19
    GROUP BY zone_id
),
densities AS (
    SELECT zone_id, night_users, population, area_km2, ln(night_users / area_km2) AS x,
        CASE WHEN population > 0 THEN ln(population / area_km2) END AS y
    FROM nights JOIN zones USING (zone_id)
    WHERE area_km2 > 0
),
estimates AS (
    SELECT d.zone_id, held_out,
        d.area_km2 * exp(regr_intercept(t.y, t.x) + regr_slope(t.y, t.x) * d.x) AS people
    FROM densities d, densities t, (VALUES (false), (true)) v(held_out)
    WHERE t.y IS NOT NULL AND NOT (held_out AND t.zone_id = d.zone_id)
    GROUP BY d.zone_id, d.area_km2, d.x, held_out
    HAVING count(DISTINCT t.x) >= 2
)
SELECT zone_id, night_users, population, max(people) FILTER (NOT held_out) AS est_population,
    max(people) FILTER (held_out) AS holdout_population
FROM densities LEFT JOIN estimates USING (zone_id)
GROUP BY ALL
