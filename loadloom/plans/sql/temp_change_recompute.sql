SELECT seq_no, state_code, event_time,
       coalesce(avg_temp_c - lag(avg_temp_c, 6) OVER w, 0) AS derived_change,
       temp_change_6h AS given_change
FROM {{keyed_archive_rows}}
WINDOW w AS (PARTITION BY state_code ORDER BY event_time, seq_no)
