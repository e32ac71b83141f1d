SELECT state_code, strftime(event_time, '%Y-%m-%d') AS date, count(*) AS n,
       max(seq_no) AS last_seq_no, avg(abs(p - a)) AS mae_mw, sqrt(avg((p - a) ** 2)) AS rmse_mw,
       avg(100 * abs(p - a) / nullif(abs(a), 0)) AS mape_pct
FROM {{log_rows}}
WHERE state_code IS NOT NULL AND event_time IS NOT NULL AND a + p IS NOT NULL
GROUP BY ALL
