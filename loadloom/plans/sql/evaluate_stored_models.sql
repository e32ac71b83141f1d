SELECT state_code, count(*) AS n,
       avg(abs(a - g)) AS mae_global, sqrt(avg((a - g) ** 2)) AS rmse_global,
       100 * avg(abs((a - g) / (a + 1e-6))) AS mape_global,
       avg(abs(a - c)) AS mae_corrected, sqrt(avg((a - c) ** 2)) AS rmse_corrected,
       100 * avg(abs((a - c) / (a + 1e-6))) AS mape_corrected,
       100 * (rmse_global - rmse_corrected) / nullif(rmse_global, 0) AS rmse_improvement_pct,
       100 * (mape_global - mape_corrected) / nullif(mape_global, 0) AS mape_improvement_pct
FROM {{scored_training_rows}}
WHERE split_name = 'test'
GROUP BY state_code
