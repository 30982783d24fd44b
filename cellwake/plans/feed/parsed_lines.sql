-- The export lines that are not skipped, with their values and whether they are accepted.
WITH lines AS (
    SELECT *,
        CASE WHEN fmt = 'json' AND json_valid(raw_line) THEN raw_line END AS doc,
        ['record_id', 'user_id', 'ts', 'cell_id', 'event_type'] AS names,
        list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) AS csv_fields
    FROM signal_lines
    WHERE trim(raw_line, ' ') != ''
),
fields AS (
    SELECT line_id, file_name,
        CASE fmt
            WHEN 'csv' THEN regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",][^,]*|)){5}')
            WHEN 'json' THEN json_type(doc) = 'OBJECT' AND list_bool_and(list_transform(
                names,
                lambda name: coalesce(json_type(doc, '$.' || name), 'NULL')
                    SIMILAR TO if(name LIKE '%_id', 'NULL|U?BIGINT', 'NULL|VARCHAR')
            ))
        END AS fits,
        if(
            fmt = 'csv', csv_fields, list_transform(names, lambda name: doc ->> ('$.' || name))
        ) AS texts
    FROM lines
    WHERE NOT (fmt = 'csv' AND csv_fields IS NOT DISTINCT FROM names)
),
typed AS (
    SELECT *,
        list_transform(
            texts, lambda t: if(t SIMILAR TO '[+-]?[0-9]+', try_cast(t AS BIGINT), NULL)
        ) AS ids,
        CASE WHEN regexp_full_match(
            texts[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN make_timestamp(epoch_us(try_cast(texts[3] AS TIMESTAMPTZ))) END AS ts
    FROM fields
)
SELECT line_id, file_name, ids[1] AS record_id, ids[2] AS user_id, ts, ids[4] AS cell_id,
    texts[5] AS event_type,
    coalesce(fits, false) AND record_id IS NOT NULL
        AND (user_id IS NULL) = (texts[2] IS NULL)
        AND (ts IS NULL) = (texts[3] IS NULL)
        AND (cell_id IS NULL) = (texts[4] IS NULL) AS accepted
FROM typed
