SELECT state_code, avg(abs(a - p)) AS mae, avg(abs(a - p) / nullif(abs(a), 0)) AS mape
FROM {{log_rows}}
WHERE state_code IS NOT NULL
GROUP BY state_code
