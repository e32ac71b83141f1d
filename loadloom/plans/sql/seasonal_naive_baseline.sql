WITH predicted AS (
    SELECT state_code, gross_load_mw AS a,
           lag(gross_load_mw, 24) OVER (PARTITION BY state_code ORDER BY event_time, seq_no) AS p
    FROM {{keyed_archive_rows}}
    WHERE gross_load_mw IS NOT NULL
)
SELECT state_code, count(*) AS n, avg(abs(p - a)) AS mae_mw, sqrt(avg((p - a) ** 2)) AS rmse_mw,
       avg(100 * abs(p - a) / nullif(abs(a), 0)) AS mape_pct
FROM predicted
WHERE p IS NOT NULL
GROUP BY state_code
