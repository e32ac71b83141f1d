WITH scored AS MATERIALIZED {{scored_training_rows}},
lines AS (
    SELECT state_code, count(*) AS train_samples,
           if(count(DISTINCT avg_temp_c) > 1, regr_slope(a - g, avg_temp_c), 0) AS slope,
           avg(a - g) - slope * avg(avg_temp_c) AS intercept
    FROM scored
    WHERE split_name = 'train'
    GROUP BY state_code
    HAVING count(*) >= 300
)
SELECT state_code, train_samples, count(*) AS test_samples, slope, intercept,
       sqrt(avg((a - g) ** 2)) AS global_rmse,
       sqrt(avg((a - g - intercept - slope * avg_temp_c) ** 2)) AS corrected_rmse,
       100 * (global_rmse - corrected_rmse) / (global_rmse + 1e-9) AS improvement_pct,
       if(improvement_pct > 5, 'Yes', 'No') AS saved
FROM scored JOIN lines USING (state_code)
WHERE split_name = 'test'
GROUP BY state_code, train_samples, slope, intercept
