-- The prediction export, with `a` for the actual and `p` for the prediction.
WITH readings AS (
    SELECT * REPLACE (if(isfinite(gross_load_mw), gross_load_mw, NULL) AS gross_load_mw,
                      if(isfinite(predicted_load_mw), predicted_load_mw, NULL) AS predicted_load_mw,
                      if(isfinite(avg_temp_c), avg_temp_c, NULL) AS avg_temp_c,
                      if(isfinite(avg_humidity_pct), avg_humidity_pct, NULL) AS avg_humidity_pct)
    FROM prediction_export
)
SELECT *, gross_load_mw AS a, predicted_load_mw AS p FROM {{timed_readings}}
