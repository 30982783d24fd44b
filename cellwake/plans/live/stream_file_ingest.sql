-- uses: parsed_lines
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (NOT accepted) AS n_rejected,
    min(ts) FILTER (accepted) AS first_ts, max(ts) FILTER (accepted) AS last_ts
FROM (SELECT DISTINCT file_name FROM signal_lines) LEFT JOIN parsed_lines USING (file_name)
GROUP BY file_name
