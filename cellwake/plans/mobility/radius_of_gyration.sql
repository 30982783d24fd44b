-- uses: clean_points
WITH centres AS (
    SELECT user_id, avg(lon) AS lon, avg(lat) AS lat, count(DISTINCT (lon, lat)) AS n_positions
    FROM clean_points
    GROUP BY user_id
),
offsets AS (
    SELECT user_id, c.lon AS mean_lon, c.lat AS mean_lat, n_positions,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(c.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)
        )) AS metres
    FROM clean_points p JOIN centres c USING (user_id)
)
SELECT user_id, count(*) AS n_points, mean_lon, mean_lat,
    sqrt(avg(if(n_positions = 1, 0, metres * metres))) AS radius_m
FROM offsets
GROUP BY ALL
