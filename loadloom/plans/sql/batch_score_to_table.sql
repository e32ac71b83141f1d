WITH series AS (
    SELECT * REPLACE (avg_temp_c_imputed AS avg_temp_c,
                      avg_humidity_pct_imputed AS avg_humidity_pct),
           gross_load_mw_imputed AS load, (event_time, msg_offset) AS place
    FROM {{stream_clean_to_table}}
),
inputs AS MATERIALIZED (
    SELECT msg_offset AS row_id, * REPLACE (coalesce(load_lag_168h, load_lag_24h) AS load_lag_168h)
    FROM {{series_features}}
    WHERE load_lag_1h + load_lag_2h + load_lag_3h + load_lag_24h IS NOT NULL
)
SELECT msg_offset, state_code, event_time, date, hour, gross_load_mw, COLUMNS('^load_(lag|roll)_'),
       global_pred, residual_pred, predicted_load_mw
FROM {{model_outputs}}
