-- uses: user_visits
SELECT * FROM user_visits WHERE end_ts >= start_ts + INTERVAL 1200 SECOND
