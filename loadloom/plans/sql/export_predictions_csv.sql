SELECT nullif(state_code, '') AS state_code, nullif(timestamp_utc, '') AS timestamp_utc,
       gross_load_mw, p AS predicted_load_mw, avg_temp_c, avg_humidity_pct, is_weekend
FROM {{log_rows}}
