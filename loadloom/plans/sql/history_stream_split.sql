WITH indexed AS (
    SELECT *, if(event_time IS NULL, NULL,
                 dense_rank() OVER (ORDER BY event_time NULLS LAST) - 1) AS time_index
    FROM {{archive_rows}}
)
SELECT seq_no,
       CASE WHEN time_index IS NULL THEN 'rejected'
            WHEN time_index < 168 THEN 'history' ELSE 'stream' END AS subset,
       time_index, nullif(state_code, '') AS state_code, nullif(timestamp_utc, '') AS timestamp_utc,
       gross_load_mw, hour_of_day, day_of_week, is_weekend, is_holiday_state,
       avg_temp_c, temp_change_6h, avg_humidity_pct
FROM indexed
