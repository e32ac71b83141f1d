WITH fields AS (
    SELECT unnest({{wire_keys}}[3:]) AS wire_key, unnest(cells[3:]) AS cell, document,
           unnest(integers[3:]) AS whole
    FROM {{decoded_messages}}
    WHERE document IS NOT NULL
),
classified AS (
    SELECT wire_key,
           CASE WHEN NOT list_contains(json_keys(document), wire_key) THEN 'absent'
                WHEN cell IS NULL THEN 'null'
                WHEN cell = 'NaN' THEN 'nan'
                WHEN cell = '' THEN 'empty'
                WHEN whole IS NOT NULL THEN 'ok'
                WHEN list_contains({{wire_keys}}[4:7], wire_key) THEN 'unreadable'
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'ok'
                ELSE 'unreadable' END AS outcome
    FROM fields
)
SELECT wire_key,
       count(*) FILTER (outcome = 'absent') AS n_absent,
       count(*) FILTER (outcome = 'null') AS n_null,
       count(*) FILTER (outcome = 'nan') AS n_nan,
       count(*) FILTER (outcome = 'empty') AS n_empty,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable
FROM (SELECT unnest({{wire_keys}}[3:]) AS wire_key) LEFT JOIN classified USING (wire_key)
GROUP BY wire_key
