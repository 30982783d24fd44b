-- uses: sightings
WITH days AS (
    SELECT DISTINCT user_id, lower(trim(home_region)) AS region, ts::DATE AS day
    FROM sightings JOIN subscribers USING (user_id)
    WHERE lower(trim(home_region)) NOT IN ('', 'local')
),
numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS spell FROM days
),
spells AS (
    SELECT region, min(day) AS arrival_day, count(*) - 1 AS nights
    FROM numbered
    GROUP BY user_id, region, spell
)
SELECT region, arrival_day, count(*) AS n_spells, count(*) FILTER (nights = 0) AS n_day_trips,
    sum(nights)::BIGINT AS n_nights
FROM spells
GROUP BY ALL
