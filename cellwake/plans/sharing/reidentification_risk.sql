-- uses: user_stays
WITH levels(level) AS (VALUES ('cell'), ('zone')),
sizes(n_places) AS (VALUES (1), (2), (3), (4)),
ranked AS (
    SELECT level, user_id, if(level = 'cell', cell_id, zone_id) AS place,
        sum(epoch_us(end_ts) - epoch_us(start_ts)) AS micros,
        row_number() OVER (PARTITION BY level, user_id ORDER BY micros DESC, place) AS rank_no
    FROM user_stays, levels
    GROUP BY level, user_id, place
),
signatures AS (
    SELECT level, n_places, list(place ORDER BY place) AS signature
    FROM ranked JOIN sizes ON rank_no <= n_places
    GROUP BY level, n_places, user_id
),
crowds AS (SELECT level, n_places, signature, count(*) AS n FROM signatures GROUP BY ALL)
SELECT level, n_places, coalesce(sum(n), 0)::BIGINT AS n_users, count(n) AS n_signatures,
    count(*) FILTER (n = 1) AS n_unique, coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS n_below_five
FROM levels CROSS JOIN sizes LEFT JOIN crowds USING (level, n_places)
GROUP BY ALL
