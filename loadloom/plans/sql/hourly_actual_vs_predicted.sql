SELECT state_code, strftime(event_time, '%Y-%m-%d') AS date, strftime(event_time, '%H') AS hour,
       count(*) AS n, avg(a) AS avg_actual_load, avg(p) AS avg_predicted_load
FROM {{log_rows}}
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
