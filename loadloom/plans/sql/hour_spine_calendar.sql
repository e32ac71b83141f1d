WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(event_time)), max(event_time),
                                  INTERVAL 1 HOUR)) AS event_time
    FROM {{archive_rows}}
)
SELECT unnest((SELECT list(state_code) FROM state_names)) AS state_code, event_time,
       hour(event_time)::INTEGER AS hour_of_day, isodow(event_time)::INTEGER AS day_of_week,
       (isodow(event_time) >= 6)::INTEGER AS is_weekend,
       (EXISTS (
           FROM holidays WHERE holiday_month = month(event_time) AND holiday_day = day(event_time)
       ))::INTEGER AS is_holiday_state
FROM hours
