-- uses: parsed_lines
SELECT file_name, record_id, user_id, ts, cell_id, event_type
FROM parsed_lines
WHERE accepted
