-- Every non-empty line of every file as a list of fields; the header has row_no 0.
WITH files AS (
    SELECT file_id, list_filter(string_split(replace(content, e'\r\n', e'\n'), e'\n'),
                                lambda line: line <> '') AS lines
    FROM csv_files
),
lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM files
)
SELECT file_id, row_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
FROM lines
