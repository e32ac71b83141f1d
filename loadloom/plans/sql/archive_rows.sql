WITH raw AS (FROM load_history), readings AS {{finite_measures}}
FROM {{timed_readings}}
