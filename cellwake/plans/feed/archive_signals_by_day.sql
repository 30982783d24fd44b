-- uses: records
SELECT ts::DATE AS day, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
    count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM records
GROUP BY ALL
