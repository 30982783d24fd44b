-- uses: record_outcomes
SELECT received_ts::DATE AS delivery_day, outcome, count(*) AS n_rows
FROM record_outcomes
GROUP BY ALL
