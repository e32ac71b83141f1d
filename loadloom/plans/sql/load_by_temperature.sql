SELECT state_code, floor(avg_temp_c)::BIGINT AS from_temp_c, count(*) AS n,
       avg(a) AS mean_actual_mw, avg(p) AS mean_predicted_mw
FROM {{export_rows}}
WHERE state_code IS NOT NULL AND a + p + avg_temp_c IS NOT NULL
GROUP BY ALL
