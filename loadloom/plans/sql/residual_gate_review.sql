SELECT state_code, count(*) FILTER (split_name = 'validation') AS validation_rows,
       sqrt(avg((a - g) ** 2) FILTER (split_name = 'validation')) AS global_rmse,
       sqrt(avg((a - c) ** 2) FILTER (split_name = 'validation')) AS corrected_rmse,
       100 * (global_rmse - corrected_rmse) / (global_rmse + 1e-9) AS improvement_pct,
       improvement_pct > 5 AS is_kept,
       sqrt(if(is_kept, avg((a - c) ** 2) FILTER (split_name = 'test'),
                        avg((a - g) ** 2) FILTER (split_name = 'test'))) AS test_rmse
FROM {{scored_training_rows}}
WHERE c IS NOT NULL
GROUP BY state_code
HAVING validation_rows > 0
