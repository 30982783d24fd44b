-- uses: records
SELECT ts::DATE AS day, count(*) AS n_before, count(opted_out_ts) AS n_erased,
    count(DISTINCT user_id) FILTER (opted_out_ts IS NOT NULL) AS n_users_erased,
    count(*) FILTER (opted_out_ts IS NULL) AS n_after
FROM records LEFT JOIN subscribers USING (user_id)
GROUP BY ALL
