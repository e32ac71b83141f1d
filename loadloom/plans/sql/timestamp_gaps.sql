WITH steps AS (
    SELECT lag(event_time) OVER (ORDER BY event_time) AS previous_time, event_time AS next_time
    FROM (SELECT DISTINCT event_time FROM {{archive_rows}} WHERE event_time IS NOT NULL)
)
SELECT *, date_diff('second', previous_time, next_time) / 3600 AS gap_hours
FROM steps
WHERE gap_hours <> 1
