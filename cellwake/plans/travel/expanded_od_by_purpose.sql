-- uses: user_trips, user_weights
SELECT origin_zone, dest_zone,
    CASE
        WHEN origin_cell = home_cell AND dest_cell = work_cell THEN 'home_work'
        WHEN origin_cell = work_cell AND dest_cell = home_cell THEN 'home_work'
        WHEN home_cell IN (origin_cell, dest_cell) THEN 'home_other'
        ELSE 'non_home'
    END AS purpose,
    count(*) AS n_trips, sum(weight) AS expanded_trips
FROM user_trips JOIN user_weights USING (user_id)
GROUP BY ALL
