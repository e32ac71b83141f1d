WITH gains AS (
    SELECT state_code, rmse_global, rmse_corrected,
           100 * (rmse_global - rmse_corrected) / (rmse_global + 1e-9) AS improvement_pct,
           if(improvement_pct > 5, 'Yes', 'No') AS saved, unnest(['top', 'bottom']) AS list_name
    FROM {{evaluate_stored_models}}
    WHERE rmse_corrected IS NOT NULL
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY if(list_name = 'top', -1, 1) * improvement_pct, state_code
       )::INTEGER AS place,
       * EXCLUDE (list_name)
FROM gains
QUALIFY place <= 10
