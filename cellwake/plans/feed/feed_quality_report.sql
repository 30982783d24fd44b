-- uses: records
WITH delays AS (
    SELECT *, date_trunc('hour', received_ts) AS slot_start,
        (epoch_us(received_ts) - epoch_us(ts)) / 1e6 AS delay_s,
        row_number() OVER (PARTITION BY slot_start ORDER BY delay_s NULLS LAST) AS position,
        count(ts) OVER (PARTITION BY slot_start) AS n_delays
    FROM records
)
SELECT slot_start,
    count(*) AS n_rows,
    count(*) - count(DISTINCT record_id) AS n_repeats,
    count(*) - count(user_id) AS n_null_user,
    count(*) - count(ts) AS n_null_ts,
    count(*) - count(cell_id) AS n_null_cell,
    count(cell_id) FILTER (cell_id NOT IN (SELECT cell_id FROM cells)) AS n_unknown_cell,
    count(*) FILTER (
        coalesce(lower(trim(event_type)), '')
            NOT IN ('periodic', 'handover', 'data', 'call', 'sms', 'attach', 'detach')
    ) AS n_odd_event,
    count(*) FILTER (delay_s < 0) AS n_future,
    count(*) FILTER (delay_s > 7200) AS n_late,
    min(delay_s) FILTER (position * 100 >= n_delays * 50) AS median_delay_s,
    min(delay_s) FILTER (position * 100 >= n_delays * 99) AS p99_delay_s
FROM delays
GROUP BY slot_start
