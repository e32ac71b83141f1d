WITH series AS (
    SELECT seq_no, state_code, event_time, gross_load_mw, hour_of_day, day_of_week, is_weekend,
           is_holiday_state, avg_temp_c, temp_change_6h, avg_humidity_pct,
           gross_load_mw AS load, (event_time, seq_no) AS place
    FROM {{keyed_archive_rows}}
    WHERE gross_load_mw IS NOT NULL
)
SELECT seq_no,
       CASE WHEN row_number() OVER in_time <= 70 * count(*) OVER () // 100 THEN 'train'
            WHEN row_number() OVER in_time <= 85 * count(*) OVER () // 100 THEN 'validation'
            ELSE 'test' END AS split_name,
       * EXCLUDE (seq_no)
FROM {{series_features}}
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_time AS (ORDER BY event_time, state_code, seq_no)
