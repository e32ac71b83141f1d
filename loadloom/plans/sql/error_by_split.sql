WITH predictions AS (
    SELECT split_name, a, unnest(['global', 'corrected', 'naive']) AS predictor,
           unnest([g, predicted_load_mw, load_lag_24h]) AS p
    FROM {{scored_training_rows}}
)
SELECT split_name, predictor, count(*) AS n, avg(abs(a - p)) AS mae_mw,
       sqrt(avg((a - p) ** 2)) AS rmse_mw, 100 * avg(abs((a - p) / (a + 1e-6))) AS mape_pct
FROM predictions
GROUP BY ALL
