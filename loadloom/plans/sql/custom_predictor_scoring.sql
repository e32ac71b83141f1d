SELECT seq_no, state_code, event_time, gross_load_mw,
       0.6 * load_lag_1h + 0.25 * load_lag_24h + 0.15 * load_lag_168h AS predicted_load_mw
FROM {{fallback_features}}
