WITH raw AS (FROM warmup_history), readings AS {{finite_measures}}
FROM {{timed_readings}}
WHERE state_code IS NOT NULL AND event_time IS NOT NULL
