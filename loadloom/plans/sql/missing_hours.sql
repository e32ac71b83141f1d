WITH seen AS (
    SELECT state_code, event_time FROM {{export_rows}}
    WHERE state_code IS NOT NULL AND event_time IS NOT NULL
)
SELECT state_code,
       unnest(generate_series(min(event_time), max(event_time), INTERVAL 1 HOUR)) AS missing_time
FROM seen
GROUP BY state_code
EXCEPT
FROM seen
