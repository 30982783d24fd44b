-- uses: user_trips
WITH timed AS (
    SELECT *, (epoch_us(arrive_ts) - epoch_us(depart_ts)) / 1e6 AS duration_s FROM user_trips
)
SELECT origin_zone, dest_zone,
    isodow(depart_ts) <= 5 AND hour(depart_ts) IN (7, 8, 17, 18) AS is_peak,
    count(*) AS n_trips, median(duration_s) AS median_s, quantile_cont(duration_s, 0.95) AS p95_s,
    avg(distance_m) AS mean_distance_m, sum(distance_m) / sum(duration_s) * 3.6 AS speed_kmh
FROM timed
GROUP BY ALL
