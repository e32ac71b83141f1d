SELECT msg_offset, state_code, timestamp_utc, gross_load_mw, hour_of_day, day_of_week, is_weekend,
       is_holiday_state, avg_temp_c, temp_change_6h, avg_humidity_pct,
       if(gross_load_mw IS NULL, NULL, least(greatest(gross_load_mw, 0), 1000000))
           AS gross_load_mw_clipped,
       if(avg_temp_c IS NULL, NULL, least(greatest(avg_temp_c, -30), 55)) AS avg_temp_c_clipped,
       if(avg_humidity_pct IS NULL, NULL, least(greatest(avg_humidity_pct, 0), 100))
           AS avg_humidity_pct_clipped,
       gross_load_mw_clipped AS gross_load_mw_imputed,
       avg_temp_c_clipped AS avg_temp_c_imputed,
       avg_humidity_pct_clipped AS avg_humidity_pct_imputed,
       if(gross_load_mw_clipped <> gross_load_mw, 1, 0) AS load_anomaly_flag,
       if(avg_temp_c_clipped <> avg_temp_c OR avg_humidity_pct_clipped <> avg_humidity_pct, 1, 0)
           AS weather_anomaly_flag,
       event_time, strftime(event_time, '%Y-%m-%d') AS date, strftime(event_time, '%H') AS hour
FROM {{placed_messages}}
WHERE hour_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 1 AND 7
