-- The users with a home, and the residents that each stands for.
-- uses: user_anchors
SELECT user_anchors.*, coalesce(population, 0) / count(*) OVER (PARTITION BY home_zone) AS weight
FROM user_anchors LEFT JOIN zones ON zone_id = home_zone
WHERE home_zone IS NOT NULL
