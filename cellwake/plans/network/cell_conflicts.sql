-- For every positioned cell, its number of neighbours and the cells that need another code than it.
-- uses: cell_transitions, cell_distances
WITH near AS (
    SELECT a.cell_id, b.cell_id AS other FROM cells a JOIN cells b USING (lon, lat)
    UNION
    SELECT unnest([from_cell, to_cell]), unnest([to_cell, from_cell])
    FROM cell_transitions JOIN cell_distances ON cell_a = from_cell AND cell_b = to_cell
    WHERE metres <= 3000
)
SELECT a.cell_id, count(DISTINCT a.other) - 1 AS n_neighbours,
    coalesce(list(DISTINCT b.other) FILTER (b.other != a.cell_id), []) AS rivals
FROM near a JOIN near b ON b.cell_id = a.other
GROUP BY a.cell_id
