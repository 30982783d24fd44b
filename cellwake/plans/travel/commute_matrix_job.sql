-- uses: user_anchors
SELECT home_zone, work_zone, count(*) AS n_users
FROM user_anchors
WHERE home_zone IS NOT NULL AND work_zone IS NOT NULL
GROUP BY ALL
