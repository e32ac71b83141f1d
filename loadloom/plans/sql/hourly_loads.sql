SELECT state_code, date_trunc('hour', event_time) AS hour, gross_load_mw, avg_temp_c
FROM {{keyed_archive_rows}}
WHERE gross_load_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_code, hour ORDER BY event_time DESC, seq_no DESC) = 1
