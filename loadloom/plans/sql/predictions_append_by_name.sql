SELECT origin, nullif(state_code, '') AS state_code, nullif(timestamp_utc, '') AS timestamp_utc,
       gross_load_mw, hour_of_day, day_of_week, is_weekend, is_holiday_state,
       avg_temp_c, temp_change_6h, avg_humidity_pct, predicted_load_mw,
       if(origin = 'log', p, NULL) AS global_predicted_load_mw
FROM (SELECT 'export' AS origin, * FROM {{export_rows}}
      UNION ALL BY NAME
      SELECT 'log' AS origin, * FROM {{log_rows}})
