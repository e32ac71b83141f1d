WITH inputs AS MATERIALIZED (SELECT msg_offset AS row_id, * FROM {{online_features}})
SELECT msg_offset, state_code, timestamp_utc, gross_load_mw, hour_of_day, day_of_week, is_weekend,
       is_holiday_state, avg_temp_c, temp_change_6h, avg_humidity_pct, COLUMNS('^load_(lag|roll)_'),
       global_pred, residual_pred, predicted_load_mw
FROM {{model_outputs}}
