WITH series AS (
    SELECT origin, seq_no, state_code, event_time, gross_load_mw,
           gross_load_mw AS load, (event_time, origin, seq_no) AS place
    FROM (SELECT 'archive' AS origin, * FROM {{keyed_archive_rows}}
          UNION ALL
          SELECT 'new', * FROM {{warmup_rows}})
)
FROM {{series_features}}
