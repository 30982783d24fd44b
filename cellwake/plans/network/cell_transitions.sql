-- uses: clean_points
WITH moves AS (
    SELECT lag(cell_id) OVER w AS from_cell, cell_id AS to_cell
    FROM clean_points
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY from_cell != to_cell AND ts <= lag(ts) OVER w + INTERVAL 3600 SECOND
)
SELECT from_cell, to_cell, count(*) AS n_transitions FROM moves GROUP BY ALL
