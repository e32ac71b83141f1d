WITH changes AS (WITH readings AS {{csv_ingest_by_header}} FROM {{timed_readings}}),
both_sides AS (FROM {{archive_rows}} UNION ALL BY NAME FROM changes)
SELECT state_code, event_time, gross_load_mw, hour_of_day, day_of_week, is_weekend,
       is_holiday_state, avg_temp_c, temp_change_6h, avg_humidity_pct,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(seq_no) OVER same_key > 0 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM both_sides
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
WINDOW same_key AS (PARTITION BY state_code, event_time)
QUALIFY row_number() OVER (same_key ORDER BY file_id DESC NULLS LAST, row_no DESC, seq_no DESC) = 1
