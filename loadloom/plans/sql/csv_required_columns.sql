WITH files AS (
    SELECT file_id, {{wire_keys}} AS keys, arg_min(fields, row_no) AS header,
           count(*) - 1 AS lines
    FROM {{backfill_lines}}
    GROUP BY file_id
),
checked AS (
    SELECT *, list_filter(keys, lambda k: NOT list_contains(header, k)) AS lacking FROM files
)
SELECT file_id, file_name,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN header IS NULL THEN 'no_header'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       if(len(lacking) = 0, '', array_to_string(lacking, ',')) AS missing_columns,
       coalesce(lines, 0) AS data_lines
FROM csv_files LEFT JOIN checked USING (file_id)
