-- The rows of `readings` with event_time, which is null unless the text is a valid time.
SELECT *,
       CASE WHEN strftime(try_cast(timestamp_utc AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp_utc
            THEN try_cast(timestamp_utc AS TIMESTAMP) END AS event_time
FROM readings
