-- One row per stay and date that it touches.
-- uses: user_stays
SELECT *, unnest(generate_series(start_ts::DATE, end_ts::DATE, INTERVAL 1 DAY))::DATE AS day
FROM user_stays
