WITH series AS (
    SELECT seq_no, state_code, event_time, gross_load_mw,
           gross_load_mw AS load, (event_time, seq_no) AS place
    FROM {{keyed_archive_rows}}
)
FROM {{series_features}}
