-- uses: venue_stays, user_anchors
WITH visitors AS (
    SELECT venue_id, home_zone, count(DISTINCT user_id) AS n_users
    FROM venue_stays JOIN user_anchors USING (user_id)
    WHERE cell_id != home_cell AND cell_id IS DISTINCT FROM work_cell
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INT AS rank_no, n_users / sum(n_users) OVER venue AS share,
    sum(n_users) OVER ranked / sum(n_users) OVER venue AS cumulative_share
FROM visitors
WINDOW venue AS (PARTITION BY venue_id),
    ranked AS (PARTITION BY venue_id ORDER BY n_users DESC, home_zone)
