SELECT state_code, event_time, count(*) AS row_count,
       count(DISTINCT [gross_load_mw, hour_of_day, day_of_week, is_weekend, is_holiday_state,
                       avg_temp_c, temp_change_6h, avg_humidity_pct]) AS versions,
       min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no,
       min(gross_load_mw) AS min_load_mw, max(gross_load_mw) AS max_load_mw
FROM {{keyed_archive_rows}}
GROUP BY state_code, event_time
HAVING count(*) > 1
