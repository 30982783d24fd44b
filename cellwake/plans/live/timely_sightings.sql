-- The sightings that arrive at most two hours after their time, and not before it.
-- uses: sightings
SELECT * FROM sightings WHERE received_ts BETWEEN ts AND ts + INTERVAL 2 HOUR
