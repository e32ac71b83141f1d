SELECT state_code, unnest(['RMSE_Global', 'RMSE_Corrected']) AS model_name,
       unnest([rmse_global, rmse_corrected]) AS rmse
FROM {{evaluate_stored_models}}
WHERE rmse_corrected IS NOT NULL
