WITH hourly AS {{hourly_loads}},
grid AS (
    SELECT state_code, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM hourly
    GROUP BY state_code
),
series AS (
    SELECT state_code, hour AS event_time, gross_load_mw, gross_load_mw AS load, hour AS place
    FROM grid LEFT JOIN hourly USING (state_code, hour)
)
FROM {{series_features}}
