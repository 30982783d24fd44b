-- uses: user_trips
WITH entries AS (
    SELECT DISTINCT entry_id, user_id, epoch_us(start_ts) AS start_us, epoch_us(end_ts) AS end_us,
        coalesce(nullif(lower(trim(travel_mode)), ''), 'unknown') AS travel_mode
    FROM travel_diaries
    WHERE end_ts > start_ts
),
checked AS (
    SELECT travel_mode, EXISTS (
        SELECT 1 FROM user_trips t
        WHERE t.user_id = e.user_id
            AND 2 * (least(end_us, epoch_us(arrive_ts)) - greatest(start_us, epoch_us(depart_ts)))
                >= end_us - start_us
    ) AS detected
    FROM entries e
)
SELECT travel_mode, count(*) AS n_entries, count(*) FILTER (detected) AS n_detected,
    n_detected / n_entries AS recall
FROM checked
GROUP BY travel_mode
