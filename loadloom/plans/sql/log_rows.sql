-- The prediction log, with `a` for the actual and `p` for the prediction.
WITH raw AS (FROM prediction_log), readings AS {{finite_measures}}
SELECT *, gross_load_mw AS a,
       if(isfinite(global_predicted_load_mw), global_predicted_load_mw, NULL) AS p
FROM {{timed_readings}}
