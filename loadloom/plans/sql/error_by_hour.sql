SELECT hour(event_time)::INTEGER AS hour_of_day, count(*) AS n, avg(abs(p - a)) AS mae_mw,
       avg(100 * abs(p - a) / nullif(abs(a), 0)) AS mape_pct
FROM {{export_rows}}
WHERE event_time IS NOT NULL AND a + p IS NOT NULL
GROUP BY ALL
