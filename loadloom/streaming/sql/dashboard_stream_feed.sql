SELECT seq_no, state_code, coalesce(state_name, state_code) AS state_name,
       coalesce(region_name, 'Other') AS region,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.000Z') AS timestamp_utc,
       coalesce(a, 0) AS gross_load_mw, coalesce(p, 0) AS global_predicted_load_mw,
       coalesce(a - p, 0) AS prediction_error_mw,
       coalesce(round(100 * abs(a - p) / nullif(a, 0), 2), 0) AS prediction_error_pct,
       coalesce(COLUMNS(['hour_of_day', 'day_of_week', 'is_weekend']), 0),
       if(hour_of_day BETWEEN 7 AND 9 OR hour_of_day BETWEEN 18 AND 21, 1, 0) AS is_peak_hour,
       coalesce(is_holiday_state, 0) AS is_holiday_state,
       coalesce(COLUMNS(['avg_temp_c', 'temp_change_6h', 'avg_humidity_pct']), 0)
FROM {{log_rows}}
LEFT JOIN state_names USING (state_code)
LEFT JOIN {{first_regions}} USING (state_code)
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
