WITH checked AS (
    SELECT state_code,
           hour_of_day IS DISTINCT FROM hour(event_time) AS bad_hour,
           day_of_week IS DISTINCT FROM isodow(event_time) AS bad_day,
           is_weekend IS DISTINCT FROM (isodow(event_time) >= 6)::INTEGER AS bad_weekend,
           is_holiday_state IS DISTINCT FROM (EXISTS (
               FROM holidays
               WHERE holiday_month = month(event_time) AND holiday_day = day(event_time)
           ))::INTEGER AS bad_holiday
    FROM {{keyed_archive_rows}}
)
SELECT state_code, count(*) AS row_count,
       count(*) FILTER (bad_hour) AS wrong_hour,
       count(*) FILTER (bad_day) AS wrong_day,
       count(*) FILTER (bad_weekend) AS wrong_weekend,
       count(*) FILTER (bad_holiday) AS wrong_holiday,
       count(*) FILTER (bad_hour OR bad_day OR bad_weekend OR bad_holiday) AS wrong_any
FROM checked
GROUP BY state_code
