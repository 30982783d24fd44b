WITH states AS (
    SELECT cell_id, NULL::TIMESTAMP AS valid_from, {lon: lon, lat: lat, zone_id: zone_id} AS state
    FROM cells
    UNION ALL
    SELECT cell_id, make_timestamp(epoch_us(effective_ts)),
        if(retired, NULL, {lon: lon, lat: lat, zone_id: zone_id})
    FROM cell_changes
    WHERE effective_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_id, effective_ts ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY cell_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY cell_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM turns
)
SELECT cell_id,
    (row_number() OVER (PARTITION BY cell_id ORDER BY valid_from NULLS FIRST))::INT AS version_no,
    state.lon AS lon, state.lat AS lat, state.zone_id AS zone_id, valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
