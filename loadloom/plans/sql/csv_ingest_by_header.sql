WITH split_lines AS {{backfill_lines}},
headers AS (
    SELECT file_id, fields AS header, {{wire_keys}} AS keys FROM split_lines WHERE row_no = 0
),
texts AS (
    SELECT file_id, row_no,
           list_transform(keys, lambda k: nullif(fields[list_position(header, k)], '')) AS cells
    FROM split_lines JOIN headers USING (file_id)
    WHERE row_no > 0 AND list_has_all(header, keys) AND len(fields) = len(header)
)
SELECT * EXCLUDE (cells, numbers, integers) FROM {{typed_cells}}
