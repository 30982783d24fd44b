-- uses: records, parsed_lines
WITH changed AS (
    SELECT record_id, user_id, ts, cell_id, event_type
    FROM parsed_lines
    WHERE accepted
    QUALIFY line_id = max(line_id) OVER (PARTITION BY record_id)
    EXCEPT
    SELECT record_id, user_id, ts, cell_id, event_type FROM records
)
SELECT *, if(record_id IN (SELECT record_id FROM records), 'updated', 'inserted') AS action
FROM changed
